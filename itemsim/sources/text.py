"""Line-oriented text inputs and outputs. Every input reader also accepts the equivalent Parquet table."""

from codecs import BOM_UTF8
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from itemsim.operators.dictionary import Dictionary, from_lines, parse_dictionary_lines
from itemsim.operators.ordering import number_sorted_chunks
from itemsim.scratch import materialise, scratch_path
from itemsim.session import run_concurrently
from itemsim.sources.folders import copy_file, list_files
from itemsim.sources.tables import is_parquet_path, read_table


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory or glob as (file_name, split_start, line_text), splitting on LF, CRLF and CR."""
    return spark.read.text(path).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split_start",
        "value AS line_text",
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines as (file_name, line_text), for jobs that don't depend on line order."""
    if is_parquet_path(path):
        return read_table(spark, path, "rating_lines").selectExpr(
            "_metadata.file_path AS file_name", "line_text"
        )
    return scan_lines(spark, path).drop("split_start")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines as (line_no, file_name, line_text). Text lines are numbered from 1 across all files in name order."""
    if is_parquet_path(path):
        lines_df = read_table(spark, path, "rating_lines")
        return lines_df.selectExpr(
            "line_no", "_metadata.file_path AS file_name", "line_text"
        )
    return _scan_numbered_lines(spark, path).selectExpr(
        "position + 1 AS line_no", "file_name", "line_text"
    )


def read_dump_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read dump lines as (file_name, byte_offset, line_text)."""
    return (
        read_table(spark, path, "dump_lines")
        if is_parquet_path(path)
        else read_lines_with_offsets(spark, path).drop("ending")
    )


def read_lines_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as (file_name, byte_offset, line_text, ending), with exact byte offsets.

    The reader splits on LF only, so that each line's bytes can be counted; the text between two LFs must fit in
    memory. Offsets are running sums of line sizes within each split and of split sizes within each file. For
    compressed files, offsets refer to the decompressed text.
    """
    lines_expr = (
        r"explode(regexp_extract_all(value || '\n', '[^\r\n]*(?:\r\n?|\n)', 0))"
    )
    raw_df = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_size",
        "_metadata.file_block_start AS split_start",
        # Decode to one character per byte, even where the text is not valid UTF-8.
        "decode(BINARY(value), 'ISO-8859-1') AS value",
    )
    lines_df = raw_df.withColumn("value", F.expr(lines_expr)).withColumn(
        "place", F.monotonically_increasing_id()
    )
    sized_df = materialise(lines_df.withColumn("size", F.length("value")))
    split_keys = ["file_name", "split_start"]

    file_window = Window.partitionBy("file_name")
    missing_bytes = F.col("file_size") - F.sum("size").over(file_window)
    # The reader strips the byte order mark (BOM), and an unterminated last line was counted with an extra LF.
    bom_size = F.when(
        missing_bytes.between(len(BOM_UTF8) - 1, len(BOM_UTF8)), len(BOM_UTF8)
    ).otherwise(0)
    split_offset = (
        bom_size
        + F.sum("size").over(file_window.orderBy("split_start"))
        - F.col("size")
    )
    splits_df = (
        sized_df.groupBy(*split_keys, "file_size")
        .agg(F.sum("size").alias("size"))
        .select(*split_keys, split_offset.alias("before"))
    )
    offset_in_split = F.sum("size").over(
        Window.partitionBy(*split_keys).orderBy("place")
    ) - F.col("size")
    return (
        sized_df.withColumn("within", offset_in_split)
        .join(splits_df, split_keys)
        .selectExpr(
            "file_name",
            "before + within AS byte_offset",
            r"STRING(encode(rtrim('\r\n', value), 'ISO-8859-1')) AS line_text",
            r"regexp_extract(right(value, 2), '[\r\n]+', 0) AS ending",
        )
    )


def read_dictionary(spark: SparkSession, path: str) -> Dictionary:
    """Build lookup tables from a file of `product_hash,product_id` lines, skipping invalid lines."""
    return from_lines(parse_dictionary_lines(read_numbered_lines(spark, path)))


def read_query_items(spark: SparkSession, path: str) -> DataFrame:
    """Read product ids, one per line, as (query_no, product_id), keeping duplicates."""
    if is_parquet_path(path):
        return read_table(spark, path, "query_items")
    return read_numbered_lines(spark, path).selectExpr(
        "line_no AS query_no", "line_text AS product_id"
    )


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read small files as (file_name, file_text), one row per file, excluding empty `_SUCCESS` markers.

    Spark's reader skips empty files and hidden files, whose names start with `_` or `.`. Empty files are added from a
    directory listing, and hidden files are read from temporary copies with non-hidden names.
    """
    if is_parquet_path(path):
        return read_table(spark, path, "dump_files")

    def read_whole_text(input_path: str, name_col: Column) -> DataFrame:
        return spark.read.text(input_path, wholetext=True).select(
            name_col.alias("file_name"), F.col("value").alias("file_text")
        )

    file_sizes = list_files(spark, path)
    empty_uris = pa.array(
        [
            uri
            for uri, size in file_sizes.items()
            if not size and not uri.endswith("/_SUCCESS")
        ],
        pa.string(),
    )
    hidden_uris = [
        uri
        for uri, size in file_sizes.items()
        if size and uri.rpartition("/")[2].startswith(("_", "."))
    ]
    files_df = spark.createDataFrame(pa.table({"file_name": empty_uris})).withColumn(
        "file_text", F.lit("")
    )
    if len(hidden_uris) < sum(size > 0 for size in file_sizes.values()):
        files_df = files_df.union(
            read_whole_text(path, F.col("_metadata.file_path")).filter(
                "file_text <> ''"
            )
        )
    if hidden_uris:
        temp_dir = scratch_path(spark, "hidden-files")
        run_concurrently(
            spark,
            *[
                partial(copy_file, spark, uri, f"{temp_dir}/{i}")
                for i, uri in enumerate(hidden_uris)
            ],
        )
        files_df = files_df.union(
            read_whole_text(
                temp_dir, F.lit(hidden_uris)[F.col("_metadata.file_name").cast("int")]
            )
        )
    return files_df.withColumn(
        "file_name", F.regexp_replace("file_name", "^file:///", "file:/")
    )


def to_csv_lines(df: DataFrame) -> DataFrame:
    """Format each row as a comma-separated text line, with no header and no quoting."""
    return df.select(F.concat_ws(",", *df.columns).alias("value"))


def read_written_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read back the exact triples from a ratings file written by this library, preserving commas in scores."""
    return _read_fields(spark, path, 3).selectExpr(
        "INT(fields[0]) AS product_hash",
        "INT(fields[1]) AS user_hash",
        "fields[2] AS score_text",
    )


def read_written_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """Read back the exact entries from a dictionary file written by this library, preserving commas in ids."""
    return _read_fields(spark, path, 2).selectExpr(
        "INT(fields[0]) AS product_hash", "fields[1] AS product_id"
    )


def _read_fields(spark: SparkSession, path: str, n_fields: int) -> DataFrame:
    return spark.read.text(path).select(F.split("value", ",", n_fields).alias("fields"))


def _scan_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    return number_sorted_chunks(scan_lines(spark, path), ["file_name", "split_start"])
