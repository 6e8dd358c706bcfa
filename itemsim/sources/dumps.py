"""Read review dumps: text files with reviews separated by empty lines, or a Parquet table of records.

Text is read line by line and grouped into records during the scan. Only the two boundary fragments of each file
split are shuffled, to reassemble records that span splits. A multi-character `lineSep` would be simpler, but it
supports only one line ending style and duplicates records when a split starts within a run of empty lines.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from itemsim.operators.reviews import parse_reviews, split_reviews
from itemsim.scratch import materialise
from itemsim.sources.tables import is_parquet_path, read_table
from itemsim.sources.text import scan_lines

_PIECE_SCHEMA = "record_id BIGINT, dump_name STRING, record_text STRING, edge STRING, split_start BIGINT"


def read_records(
    spark: SparkSession,
    path: str,
    parse: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Read complete records as (record_id, dump_name, record_text).

    For text input, `record_id` is the record's first line number and `dump_name` is its file.

    `parse` is an optional row-wise transform that must pass unknown columns through. Text is then checkpointed in
    its parsed form, which is usually much smaller.
    """
    parse = parse or (lambda records: records)
    if is_parquet_path(path):
        return parse(
            read_table(spark, path, "review_records").select(
                "record_id", "dump_name", "record_text"
            )
        )
    fragments = scan_lines(spark, path).mapInArrow(_parse_splits, _PIECE_SCHEMA)
    parsed_df = materialise(
        parse(
            fragments.withColumn(
                "edge_text", F.when(F.isnotnull("edge"), F.col("record_text"))
            )
        )
    )
    parsed_df = _assign_file_line_numbers(parsed_df)
    boundary_records = materialise(parse(_merge_boundary_records(parsed_df)))
    return (
        parsed_df.filter("edge IS NULL")
        .drop("edge", "edge_text")
        .unionByName(boundary_records)
    )


def read_reviews(
    spark: SparkSession,
    path: str,
    split_rows: bool = False,
    extra_tags: Sequence[str] = (),
) -> DataFrame:
    """Scan a dump once and checkpoint the parsed reviews, keeping raw text only for malformed records.

    With `split_rows`, each table row is treated as a chunk of dump text that may contain multiple reviews.
    """
    parse = partial(parse_reviews, extra_tags=extra_tags)
    if not is_parquet_path(path):
        return read_records(spark, path, parse)
    records = read_records(spark, path)
    return materialise(parse(split_reviews(records) if split_rows else records))


def to_dump_text(records: DataFrame) -> DataFrame:
    """Format records as dump text, each terminated by an empty line once the writer appends its LF."""
    text = F.col("record_text")
    # A trailing CR would combine with the next LF into a single CRLF, so it needs an extra LF.
    terminator = F.when(text.endswith("\r"), "\n\n").otherwise("\n")
    return records.filter(text != "").select(F.concat(text, terminator).alias("value"))


def _assign_file_line_numbers(fragments: DataFrame) -> DataFrame:
    """Convert split-relative line numbers to 1-based file line numbers.

    Each split's line count is derived from its last boundary fragment.
    """
    split_keys = ["dump_name", "split_start"]
    n_lines = F.expr(
        r"record_id + IF(edge_text = '', 0, regexp_count(edge_text, '\n') + 1)"
    )
    split_sizes = (
        fragments.filter("edge IS NOT NULL")
        .groupBy(*split_keys)
        .agg(F.max(n_lines).alias("n_lines"))
    )
    line_offset = F.sum("n_lines").over(
        Window.partitionBy("dump_name").orderBy("split_start")
    ) - F.col("n_lines")
    numbered_df = fragments.join(
        split_sizes.select(*split_keys, line_offset.alias("before")), split_keys, "left"
    )
    numbered_df = numbered_df.withColumn(
        "record_id", F.col("before") + F.col("record_id") + 1
    )
    return numbered_df.select(*fragments.drop("split_start").columns)


def _merge_boundary_records(fragments: DataFrame) -> DataFrame:
    """Reassemble records that span splits from each `end` fragment and the `start` fragments before the next `end`."""
    file_window = Window.partitionBy("dump_name").orderBy("record_id")
    sorted_texts = F.sort_array(F.collect_list(F.struct("record_id", "edge_text")))[
        "edge_text"
    ]
    return (
        fragments.filter("edge IS NOT NULL")
        .withColumn("seam", F.count_if(F.col("edge") == "end").over(file_window))
        .filter("edge_text <> ''")
        .groupBy("dump_name", "seam")
        .agg(
            F.min("record_id").alias("record_id"),
            F.array_join(sorted_texts, "\n").alias("record_text"),
        )
        .drop("seam")
    )


def _parse_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (file_name, split_start), chunks in groupby(
        _iter_split_chunks(batches), key=lambda chunk: chunk[:2]
    ):
        for first_line_numbers, texts, edge in _split_into_records(
            lines for _, _, lines in chunks
        ):
            yield pa.record_batch(
                {
                    "record_id": first_line_numbers,
                    "dump_name": pa.repeat(file_name, len(texts)),
                    "record_text": texts,
                    "edge": pa.repeat(pa.scalar(edge, texts.type), len(texts)),
                    "split_start": pa.repeat(split_start, len(texts)),
                }
            )


def _iter_split_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Scalar, pa.Scalar, pa.Array]]:
    """Yield (file name, split start, lines) for each slice of a batch that belongs to a single split."""
    for batch in batches:
        files, offsets, lines = batch.columns
        boundaries = np.flatnonzero(
            pc.or_(
                pc.not_equal(files[1:], files[:-1]),
                pc.not_equal(offsets[1:], offsets[:-1]),
            )
        )
        for start, stop in pairwise([0, *(boundaries + 1), len(lines)]):
            yield files[start], offsets[start], lines[start:stop]


def _split_into_records(
    chunks: Iterable[pa.Array],
) -> Iterator[tuple[np.ndarray, pa.Array, str | None]]:
    """Yield (first line numbers, texts, edge) for a split's complete records and its leading and trailing fragments."""
    buffer, line_offset, edge = [], 0, "start"
    for chunk in chunks:
        lines = pa.concat_arrays([*buffer, chunk])
        stops = np.flatnonzero(pc.equal(lines, ""))
        starts = np.r_[0, stops + 1]
        is_complete = starts[:-1] < stops
        if len(stops) and edge == "start":
            yield starts[:1], _join_line_ranges(lines, starts[:1], stops[:1]), edge
            is_complete[0], edge = False, "end"
        if is_complete.any():
            yield line_offset + starts[:-1][is_complete], _join_line_ranges(
                lines, starts[:-1][is_complete], stops[is_complete]
            ), None
        buffer = [lines[starts[-1] :]]
        line_offset = line_offset + starts[-1]
    yield np.array([line_offset]), _join_line_ranges(
        buffer[0], [0], [len(buffer[0])]
    ), edge


def _join_line_ranges(
    lines: pa.Array, starts: Iterable[int], stops: Iterable[int]
) -> pa.Array:
    """Join the lines of each range with LF. Every second list is a gap between ranges and is skipped."""
    line_lists = pa.ListArray.from_arrays(
        np.column_stack([starts, stops]).ravel(), lines
    )
    return pc.binary_join(line_lists, pa.scalar("\n", lines.type))[::2]
