"""Detect exact and approximate matches of benchmark passages in documents using q-gram filtering and alignment."""

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from itemsim.llm.frames import (
    BATCH_BYTES,
    Arrays,
    sanitise_text,
    make_text_udf,
    with_struct_fields,
)
from itemsim.llm.kernels.qgrams import PassageIndex
from itemsim.llm.kernels.texts import CHUNK_BYTES, byte_sizes, chunk_slices
from itemsim.scratch import scratch_path
from itemsim.session import task_count

_LEAKS_SCHEMA = "leaks ARRAY<STRUCT<item_id: BIGINT, edits: INT>>"
_STORED_INDEX_SCHEMA = "stored BINARY"
_MATCH_SCHEMA = pa.schema(
    {"row": pa.int64(), "item_id": pa.int64(), "edits": pa.int64()}
)
_BLOCKS_PER_BUCKET = 16


@dataclass(frozen=True)
class MatchSettings:
    """Leak detection settings. Texts are lowercased and non-alphanumeric runs collapsed to one space before matching.

    An item counts as leaked if any passage of `passage_chars` characters, or the whole item if shorter, matches with at
    most `error_rate` edits per character. Passages start at every offset. The edit budget is reduced where q-grams of
    `q` characters could not otherwise filter candidates, by default below 70 characters. An exact match of `run_words`
    consecutive words also counts as a leak, with zero edits. Items under `min_chars` characters are ignored because
    they match by chance.

    The benchmark is indexed in blocks of `block_chars` characters plus at most one extra item. The corpus is scanned
    once, and each batch is searched against each block in turn.
    """

    passage_chars: int = 100
    min_chars: int = 20
    error_rate: float = 0.1
    q: int = 8
    block_chars: int = 1_000_000
    run_words: int = 13

    def __post_init__(self) -> None:
        if not (
            1 <= self.q <= self.min_chars <= self.passage_chars
            and 0 <= self.error_rate < 1
        ):
            raise ValueError(
                "need 1 <= q <= min_chars <= passage_chars and 0 <= error_rate < 1"
            )
        if self.run_words < 1:
            raise ValueError("need run_words >= 1")


def with_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Add `leaks`: the (item_id, edits) of each benchmark row (item_id, text) found in the document, sorted by id.

    The array is empty for null or empty texts, and null or empty items never match. Duplicate items count once.
    Duplicate documents and documents with a null id are checked like any other. The documents are never shuffled.
    """
    files = _write_indexes(benchmark, settings)

    def find_leaks(texts: pa.Array) -> Arrays:
        matches = pa.Table.from_batches(
            [batch for file in files for batch in _search(file, texts)], _MATCH_SCHEMA
        ).sort_by("row")
        rows, item_ids, edits = (column.combine_chunks() for column in matches.columns)
        leaks = pa.StructArray.from_arrays([item_ids, edits], ["item_id", "edits"])
        return [
            pa.ListArray.from_arrays(
                np.searchsorted(rows.to_numpy(), np.arange(len(texts) + 1)), leaks
            )
        ]

    leaks = make_text_udf(find_leaks, _LEAKS_SCHEMA, BATCH_BYTES)("text")["leaks"]
    return with_struct_fields(docs, F.struct(F.array_sort(leaks).alias("leaks")))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Drop documents that contain a leaked benchmark item, leaving the rest unchanged."""
    rows = docs.select("text", F.struct("*").alias("row"))
    return (
        with_leaks(rows, benchmark, settings)
        .filter(F.size("leaks") == 0)
        .select("row.*")
    )


def _assign_blocks(benchmark: DataFrame, block_chars: int) -> DataFrame:
    """Assign each distinct item a hash bucket (`piece`) and a `block` within it, so no one task handles all items."""
    items = benchmark.select(
        F.col("item_id").cast("bigint"), sanitise_text("text").alias("text")
    ).distinct()
    size = F.length("text") + 1
    bucket_chars = _BLOCKS_PER_BUCKET * block_chars
    n_chars = items.agg(F.sum(size)).first()[0] or 0
    bucketed = items.withColumn(
        "piece",
        F.pmod(F.xxhash64("item_id", "text"), F.lit(n_chars // bucket_chars + 1)),
    )
    char_offset = (
        F.sum(size).over(Window.partitionBy("piece").orderBy("item_id", "text")) - size
    )
    blocks = bucketed.withColumn("block", F.floor(char_offset / block_chars))
    return blocks.repartition(
        task_count(items.sparkSession, n_chars, block_chars, bucket_chars),
        "piece",
        "block",
    )


def _write_indexes(benchmark: DataFrame, settings: MatchSettings) -> list[str]:
    """Index the blocks on the executors, write one file per block to the checkpoint directory and return the URIs."""

    def build_index(items: pa.Table) -> pa.Table:
        index_args = (
            settings.passage_chars,
            settings.min_chars,
            settings.error_rate,
            settings.q,
            settings.run_words,
        )
        index = PassageIndex(items["text"].combine_chunks(), *index_args)
        return pa.table(
            {"stored": [pickle.dumps((items["item_id"].combine_chunks(), vars(index)))]}
        )

    spark = benchmark.sparkSession
    path = scratch_path(spark, "passages")
    indexes = (
        _assign_blocks(benchmark, settings.block_chars)
        .groupBy("piece", "block")
        .applyInArrow(build_index, _STORED_INDEX_SCHEMA)
    )
    indexes.write.option("maxRecordsPerFile", 1).parquet(path)
    files = sorted(spark.read.schema(_STORED_INDEX_SCHEMA).parquet(path).inputFiles())
    for file in files:
        # Python workers may have no client for remote storage, so let Spark distribute remote files.
        if urlsplit(file).scheme != "file":
            spark.sparkContext.addFile(file)
    return files


def _read_indexes(file: str) -> list[tuple[pa.Array, PassageIndex]]:
    """Load a block's item ids and index from a file. Return an empty list if the file has no rows."""
    uri = urlsplit(file)
    path = (
        unquote(uri.path)
        if uri.scheme == "file"
        else SparkFiles.get(uri.path.rpartition("/")[2])
    )
    with pq.ParquetFile(path) as parquet_file:
        blocks = [
            pickle.loads(block.as_buffer())
            for block in parquet_file.read(use_threads=False)["stored"]
        ]
    return [(item_ids, PassageIndex.restored(fields)) for item_ids, fields in blocks]


def _search(file: str, texts: pa.Array) -> Iterator[pa.RecordBatch]:
    for item_ids, index in _read_indexes(file):
        for chunk in chunk_slices(byte_sizes(texts), CHUNK_BYTES):
            rows, item_indices, edits = index.search(texts[chunk]).T
            yield pa.record_batch(
                [rows + chunk.start, item_ids.take(item_indices), edits],
                schema=_MATCH_SCHEMA,
            )
