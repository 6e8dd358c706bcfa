"""Test data builders and assertion helpers. All reviews and ratings in the tests are synthetic."""

import math
import uuid
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from itemsim.sources.tables import SCHEMAS


def make_review(
    product="P1",
    user="U1",
    score="5.0",
    title="A title",
    text="Some text.",
    ending="\n",
) -> str:
    """Build the raw text of one review, omitting fields set to None."""
    fields = {
        "product/productId": product,
        "product/title": title,
        "review/userId": user,
        "review/score": score,
        "review/text": text,
    }
    return ending.join(
        f"{tag}: {value}" for tag, value in fields.items() if value is not None
    )


def string_hash(text: str) -> int:
    """Compute the reference 32-bit id hash, equivalent to Java's `String.hashCode`."""
    encoded, hash_value = text.encode("utf-16-be"), 0
    for offset in range(0, len(encoded), 2):
        hash_value = (
            31 * hash_value + int.from_bytes(encoded[offset : offset + 2])
        ) % 2**32
    return hash_value - 2**32 * (hash_value >= 2**31)


def timestamp_at_hour(hours: float) -> datetime:
    """Return the timestamp at the given offset in hours from 2023-01-01 00:00 UTC."""
    return datetime(2023, 1, 1, tzinfo=UTC) + timedelta(hours=hours)


def make_records(texts: Iterable[str | None], dump: str = "books") -> list[tuple]:
    """Build `review_records` rows from raw review texts."""
    return [(i, dump, timestamp_at_hour(i), text) for i, text in enumerate(texts)]


def make_events(ratings: Iterable[tuple]) -> list[tuple]:
    """Build `rating_events` rows, one hour apart, from (product, user, rating) tuples."""
    return [
        (i, *rating, timestamp_at_hour(i), timestamp_at_hour(i))
        for i, rating in enumerate(ratings)
    ]


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from rows; `schema` is a DDL string or the name of a standard table."""
    return spark.createDataFrame(_to_arrow_table(rows, schema))


def write_table(data_dir: Path, table_name: str, rows: Iterable[Sequence]) -> str:
    """Append the rows to a standard table in `data_dir` as a new Parquet file and return the table path."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(rows, table_name), table_dir / f"{uuid.uuid4().hex}.parquet"
    )
    return str(table_dir)


def write_rating_events(data_dir: Path, ratings: Iterable[tuple]) -> str:
    """Write (product, user, rating) tuples to `rating_events`, adding duplicates and null ids; return `data_dir`."""
    rows = make_events([*ratings, (None, 1, 3.0), (1, None, 3.0), (None, None, None)])
    write_table(data_dir, "rating_events", rows)
    write_table(data_dir, "rating_events", rows[::3])
    return str(data_dir)


def write_wide_vectors(data_dir: Path, vectors: Iterable[tuple]) -> str:
    """Write (id, vector) tuples to `wide_factors`, adding invalid vectors under extra ids; return `data_dir`."""
    invalid_vectors = [[], [1.0] * 17, [math.nan] * 16, [math.inf] * 16, [None] * 16]
    write_table(data_dir, "wide_factors", vectors)
    write_table(data_dir, "wide_factors", enumerate(invalid_vectors, 10**9))
    return str(data_dir)


def write_text(path: Path, text: str) -> str:
    """Write a text file without translating line endings."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def read_output_lines(output_dir: str) -> list[str]:
    """Read the lines of all part files in a text output directory, in file name order."""
    return [
        line
        for path in sorted(Path(output_dir).glob("part-*"))
        for line in path.read_text().split("\n")[:-1]
    ]


def collect_sorted(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples in ascending order, nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(
        zip(*[column.to_pylist() for column in table.columns]), key=_nulls_first_key
    )


def assert_close(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-7
) -> None:
    """Assert that the rows match in any order, comparing floats within `tolerance`."""
    actual = sorted(actual, key=_nulls_first_key)
    expected = sorted(expected, key=_nulls_first_key)
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, expected):
        for value, expected_value in zip(row, expected_row, strict=True):
            if isinstance(value, float) and expected_value is not None:
                assert math.isclose(
                    value, expected_value, rel_tol=tolerance, abs_tol=tolerance
                ), (row, expected_row)
            else:
                assert value == expected_value, (row, expected_row)


def assert_matches_sql(result: DataFrame, sql: str, data_dir: Path) -> None:
    """Assert that the result matches a DuckDB query over the tables in `data_dir`."""
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = data_dir / f"{name}.parquet"
            if path.exists():
                conn.sql(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        expected = conn.sql(sql).to_arrow_table()
    assert result.columns == expected.column_names
    assert_close(collect_sorted(result), collect_sorted(expected), tolerance=1e-6)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_shuffle_write_total(spark: SparkSession, unit: str) -> int:
    """Return the cumulative shuffle write of a local session; `unit` is `Bytes` or `Records`."""
    executor_source = (
        spark.sparkContext._jsc.sc()
        .env()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
    )
    return executor_source.metricRegistry().counter(f"shuffle{unit}Written").getCount()


def _to_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def _nulls_first_key(row: Sequence) -> list[tuple]:
    return [(value is not None, 0 if value is None else value) for value in row]
