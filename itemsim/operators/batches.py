"""Coalescing of Arrow record batches within a task."""

from collections.abc import Iterable, Iterator

import pyarrow as pa


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], n_rows: int
) -> Iterator[pa.Table]:
    """Buffer batches and yield a table whenever the buffer exceeds `n_rows` rows, then flush any remaining rows."""
    buffer, n_buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered_rows += batch.num_rows
        if n_buffered_rows > n_rows:
            yield pa.Table.from_batches(buffer)
            buffer, n_buffered_rows = [], 0
    if n_buffered_rows:
        yield pa.Table.from_batches(buffer)
