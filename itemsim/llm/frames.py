"""Shared helpers for corpus operators: Arrow text UDFs, document id handling, holdout splits and bounded sampling."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from itemsim.llm.kernels.texts import CHUNK_BYTES, byte_sizes, chunk_slices
from itemsim.operators.groups import top_n_per_group
from itemsim.session import MAX_BROADCAST_BYTES, apply_default_settings

WHITE_SPACE = r"\x20\x09-\x0D"
MAX_BROADCAST_IDS = MAX_BROADCAST_BYTES // 32
# Sending a text batch to Python creates several off-heap copies on the executor. The Arrow helpers in this module
# therefore cap batches at this size, unless the session configures its own limit.
BATCH_BYTES = 8 << 20

Arrays = Sequence[np.ndarray | pa.Array | list]


def sanitise_text(text: Column | str) -> Column:
    """Replace invalid UTF-8 sequences and convert null to an empty string."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def make_text_udf(
    func: Callable[..., Arrays], schema: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that maps a text column, plus any extra columns, to a struct matching `schema`.

    `func` receives the columns as Arrow arrays, about `chunk_bytes` of text at a time, and returns one array per field.
    """
    _limit_arrow_batch_size(SparkSession.active())
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @F.arrow_udf(spark_schema)
    def process_chunks(texts: pa.Array, *extra_cols: pa.Array) -> pa.Array:
        chunks = chunk_slices(byte_sizes(texts), chunk_bytes)
        results = [
            func(texts[chunk], *[column[chunk] for column in extra_cols])
            for chunk in chunks
        ]
        return pa.concat_arrays(
            [
                _to_record_batch(arrays, arrow_schema).to_struct_array()
                for arrays in results
            ]
        )

    return lambda text, *extra_cols: process_chunks(sanitise_text(text), *extra_cols)


def flat_map_texts(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Arrays],
    schema: str,
    postprocess: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter,
) -> DataFrame:
    """Flat-map `func` over chunks of rows with a `text` column, then apply `postprocess` to each partition's output."""
    _limit_arrow_batch_size(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[chunk]
            for batch in batches
            for chunk in chunk_slices(byte_sizes(batch["text"]), CHUNK_BYTES)
        )
        return postprocess(
            _to_record_batch(func(chunk), arrow_schema) for chunk in chunks
        )

    return rows.withColumn("text", sanitise_text("text")).mapInArrow(
        process_chunks, schema
    )


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct into columns, replacing any with the same name. Downstream filters won't recompute the struct."""
    fields = F.inline(F.array(struct))
    field_names = rows.select(fields).columns
    return rows.select("*", fields).drop(
        *[rows[name] for name in rows.columns if name.lower() in field_names]
    )


def quote_column_names(rows: DataFrame) -> list[str]:
    """Return backtick-quoted column names, so that dots and other special characters are treated literally."""
    return [f"`{name.replace('`', '``')}`" for name in rows.columns]


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null `doc_id` and deduplicate by id, keeping the row whose text sorts last.

    Uniqueness is checked first to avoid shuffling the documents when there are no duplicate ids.
    """
    docs = docs.where(F.isnotnull("doc_id"))
    if docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs
    rows = docs.select(F.struct("*").alias("row"))
    return top_n_per_group(
        rows, ["row.doc_id"], [F.desc("row.text"), F.to_json("row")], 1
    ).select("row.*")


def filter_by_ids(
    rows: DataFrame, ids: DataFrame, n_ids: int, how: str = "left_semi"
) -> DataFrame:
    """Keep rows whose id is in `ids`, or exclude them with `left_anti`. The only column of `ids` is the join key.

    `n_ids` is an upper bound on the number of ids. Small id sets are broadcast to avoid shuffling `rows`.
    """
    lookup = ids.toDF("listed")
    lookup = F.broadcast(lookup) if n_ids <= MAX_BROADCAST_IDS else lookup
    return rows.join(lookup, rows[ids.columns[0]].eqNullSafe(lookup["listed"]), how)


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Check whether a document is in the 20% holdout set, which is excluded from training and used for evaluation."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def is_sampled(key: Column | str, n_rows: Column | int, sample_size: int) -> Column:
    """Check whether a row's key falls in a hash-based sample of several times `sample_size` rows out of `n_rows`.

    With a limit alone, every task would send `sample_size` rows to a single task, whose input would grow with the table.
    """
    return (
        F.xxhash64(key, F.lit("draw"))
        % (F.floor(F.lit(n_rows) / (8 * sample_size)) + 1)
        == 0
    )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    apply_default_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
    )


def _to_record_batch(arrays: Arrays, arrow_schema: pa.Schema) -> pa.RecordBatch:
    columns = [
        values.cast(dtype) if isinstance(values, pa.Array) else pa.array(values, dtype)
        for values, dtype in zip(arrays, arrow_schema.types, strict=True)
    ]
    return pa.record_batch(columns, schema=arrow_schema)
