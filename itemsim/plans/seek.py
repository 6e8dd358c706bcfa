"""Index raw dump files by byte offset, so that any review can be fetched without rescanning the dump."""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemsim.operators.framing import raw_records
from itemsim.operators.reviews import IS_INCOMPLETE, parse_reviews
from itemsim.scratch import materialise
from itemsim.sources.folders import publishing, read_back, write_parts
from itemsim.sources.text import read_lines_with_offsets

_STATUS = f"CASE WHEN is_anonymous THEN 'anonymous' WHEN {IS_INCOMPLETE} THEN 'malformed' ELSE 'usable' END AS status"


def index_dump(spark: SparkSession, dump: str, output: str) -> DataFrame:
    """Write an `index` with the byte range, product id and status of each review in a file, folder or glob.

    Malformed reviews are also written to `quarantine`, with their offset and raw text.
    """
    with publishing(spark, output) as staging:
        records = raw_records(read_lines_with_offsets(spark, dump))
        reviews = materialise(
            parse_reviews(
                records.withColumn(
                    "n_bytes", F.octet_length("record_text").cast("long")
                )
            )
        )
        index = reviews.selectExpr(
            "file_name", "start_byte", "n_bytes", "first_line", "product_id", _STATUS
        )
        malformed = reviews.filter(IS_INCOMPLETE).select(
            "file_name", "start_byte", "reason", "record_text"
        )
        write_parts(staging, index=index, quarantine=malformed)
    return read_back(index, f"{output}/index")


def fetch_records(
    spark: SparkSession, index: str, output: str, where: str = "true"
) -> DataFrame:
    """Write the raw `records` whose index rows match a SQL predicate, such as `product_id = 'B01'`."""
    with publishing(spark, output) as staging:
        records = read_at(spark.read.parquet(index).filter(where))
        write_parts(staging, records=records)
    return read_back(records, f"{output}/records")


def read_at(byte_ranges: DataFrame) -> DataFrame:
    """Read only the given (file_name, start_byte, n_bytes) ranges and return (file_name, start_byte, record_text).

    The files must be uncompressed, and on a file system that PyArrow can open from the executors.
    """

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads = []
            for uri, rows in groupby(batch.to_pylist(), itemgetter("file_name")):
                file_system, path = FileSystem.from_uri(uri)
                with file_system.open_input_file(path) as file:
                    payloads += [
                        file.read_at(row["n_bytes"], row["start_byte"]) for row in rows
                    ]
            yield batch.drop_columns("n_bytes").append_column(
                "bytes", pa.array(payloads, pa.binary())
            )

    sorted_ranges = byte_ranges.select(
        "file_name", "start_byte", "n_bytes"
    ).sortWithinPartitions("file_name", "start_byte")
    records = sorted_ranges.mapInArrow(
        read_ranges, "file_name STRING, start_byte BIGINT, bytes BINARY"
    )
    return records.selectExpr("file_name", "start_byte", "STRING(bytes) AS record_text")
