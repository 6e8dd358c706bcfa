"""Test that a hot key with a third of all rows is split across tasks, and that scans prune columns and push down filters."""

import pytest
from pyspark.sql import functions as F

from itemsim.operators import framing, ordering
from itemsim.operators.groups import skew_join
from itemsim.operators.ratings import extract_distinct_triples, drop_sparse_products
from itemsim.queries import rating_matrix
from tests.support import get_executed_plan, collect_sorted

N_ROWS = 60_000
HOT_KEY = "IF(id % 3 = 0, -1, id % 5000)"


@pytest.fixture(autouse=True)
def scaled_down_cluster(configure):
    """Configure Spark to plan the small test inputs as if they were large."""
    configure(
        {
            "spark.sql.shuffle.partitions": "24",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )


@pytest.fixture
def numbers(spark):
    return spark.range(N_ROWS, numPartitions=12)


def max_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    counts = (
        df.withColumn("task", F.spark_partition_id())
        .toArrow()["task"]
        .value_counts()
        .field("counts")
        .to_numpy()
    )
    return counts.max() / counts.sum()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_splits_hot_key_unlike_plain_join(numbers, how):
    skewed_df = numbers.selectExpr(f"{HOT_KEY} AS key", "xxhash64(id) AS payload")
    counts_df = skewed_df.groupBy("key").count()
    assert max_partition_fraction(skewed_df.join(counts_df, "key", how)) > 1 / 3
    assert max_partition_fraction(skew_join(skewed_df, counts_df, "key", how)) < 0.1


def test_drop_sparse_products_avoids_skew_on_hot_key(numbers):
    reviews_df = numbers.selectExpr(
        f"IF(id < 100, 'once-' || id, STRING({HOT_KEY})) AS product_id",
        "STRING(id) AS user_id",
        "STRING(id % 5) AS score_text",
        "false AS is_anonymous",
    )
    filtered_df = drop_sparse_products(extract_distinct_triples(reviews_df))
    plan = get_executed_plan(filtered_df)
    assert "row_number(), 2, Partial" in plan and "ReusedExchange" in plan
    assert (
        filtered_df.count() == N_ROWS - 100
        and max_partition_fraction(filtered_df) < 0.1
    )


def test_line_positions_of_large_file_are_computed_in_parallel(numbers):
    lines_df = numbers.selectExpr(
        "'all' AS file_name",
        "id * 20000 AS byte_offset",
        "IF(id % 11 = 10, '', 'x') line_text",
    )
    positions_df = framing.with_line_positions(lines_df)
    assert positions_df.filter(
        "line_index * 20000 <> byte_offset OR run_no <> line_index div 11 + 1"
    ).isEmpty()
    assert max_partition_fraction(positions_df) < 0.1


def test_records_are_preserved_across_chunk_boundaries(numbers):
    lines_df = numbers.selectExpr(
        "'all' AS file_name",
        "id * 20000 AS byte_offset",
        "IF(id % 11 = 10, '', 'x') line_text",
    )
    records_df = framing.blank_separated_records(lines_df)
    record_starts = enumerate(range(0, N_ROWS, 11), 1)
    assert [row[1:4] for row in collect_sorted(records_df)] == [
        (record_no, start * 20000, min(N_ROWS - start, 10))
        for record_no, start in record_starts
    ]
    assert max_partition_fraction(records_df) < 0.1
    assert [
        row[1:4] for row in collect_sorted(framing.fixed_records(lines_df, 30_000))
    ] == [(1, 0, 30_000), (2, 6e8, 30_000)]


def test_consecutive_pairs_span_partition_boundaries(numbers):
    history_df = numbers.selectExpr(
        "IF(id < 20000, -1, id div 2) AS user", "id div 7 AS time", "id AS product"
    )
    expected = [(n, n + 1) for n in range(N_ROWS - 1) if n < 19_999 or n % 2 == 0]
    pairs_df = ordering.consecutive_pairs(history_df, "user", "time", "product")
    assert (
        collect_sorted(pairs_df) == expected and max_partition_fraction(pairs_df) < 0.2
    )


def test_dense_ids_are_contiguous_across_partitions(numbers):
    names_df = numbers.selectExpr(f"STRING({HOT_KEY}) AS name")
    expected = list(enumerate(sorted(map(str, range(-1, 5000)))))
    assert (
        collect_sorted(ordering.assign_dense_ids(names_df, "name", "number"))
        == expected
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, data_root, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(
        rating_matrix.rating_matrix_profile(spark, str(data_root / "sf0.001"))
    )
    assert "ReadSchema: struct<product_hash:bigint,user_hash:bigint>" in plan
    assert "PushedFilters: [IsNotNull(product_hash), IsNotNull(user_hash)]" in plan
