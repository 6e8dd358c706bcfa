"""Tests for packing and comparing neighbour lists, covering edge cases and shuffle volume."""

import numpy as np
import pytest

from itemsim.operators.neighbour_lists import compare_models, pack_neighbours
from itemsim.operators.search import SearchLimits, VectorSearch, neighbours
from itemsim.operators.search.ranking import MATCH_SCHEMA
from tests.support import (
    get_executed_plan,
    create_df,
    collect_sorted,
    get_shuffle_write_total,
)

VECTOR_SCHEMA = "id BIGINT, features ARRAY<FLOAT>"


def make_random_vectors(spark, n: int, rank: int):
    return create_df(
        spark,
        enumerate(np.random.default_rng(rank).normal(size=(n, rank)).tolist()),
        VECTOR_SCHEMA,
    )


def test_pack_neighbours_keeps_entries_aligned_across_partitions(spark):
    rows = [
        (query, rank, query - rank, 1 / rank)
        for query in range(600)
        for rank in (3, 1, 2)
    ]
    rows += [(None, 1, 5, 0.5), (-1, 1, 9, 0.25), (-1, 1, 8, 0.75), (-1, 1, 8, 0.5)]
    products = create_df(spark, [(0,), (-2,), (-2,), (None,)], "id BIGINT")
    assert collect_sorted(
        pack_neighbours(create_df(spark, rows, MATCH_SCHEMA).repartition(3), products)
    ) == [
        (None, [5], [0.5]),
        (-2, [], []),
        (-1, [8, 8, 9], [0.5, 0.75, 0.25]),
        *[
            (query, [query - 1, query - 2, query - 3], [1, 1 / 2, 1 / 3])
            for query in range(600)
        ],
    ]


def test_compare_models_handles_missing_null_and_duplicate_ids(spark):
    old_factors = [
        (1, [1.0]),
        (2, [2.0]),
        (3, [3.0]),
        (4, [0.0]),
        (4, [0.0]),
        (5, [9.0]),
        (None, [9.0]),
    ]
    new_factors = [
        (1, [3.0]),
        (2, [2.0]),
        (3, [-1.0]),
        (4, [0.0]),
        (6, [9.0]),
        (None, [9.0]),
    ]
    old_factors = create_df(spark, old_factors, VECTOR_SCHEMA)
    new_factors = create_df(spark, new_factors, VECTOR_SCHEMA)
    expected = [
        (1, 2, 1, 1, 0.5, False),
        (2, 2, 1, 1, 0.5, False),
        (3, 2, 0, 0, 0.0, False),
        (4, 0, 0, 0, None, False),
    ]
    assert collect_sorted(compare_models(old_factors, new_factors)) == expected
    assert compare_models(old_factors.limit(0), new_factors).collect() == []


def test_compare_models_shuffles_vectors_once_and_no_similarities(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    n = 5000
    bytes_before = get_shuffle_write_total(spark, "Bytes")
    assert (
        len(
            compare_models(
                make_random_vectors(spark, n, 3), make_random_vectors(spark, n, 16)
            ).collect()
        )
        == n
    )
    # A product's two vectors take about 100 bytes, as do its 20 neighbour ids; shuffling similarities would add 160.
    assert get_shuffle_write_total(spark, "Bytes") - bytes_before < 300 * n


@pytest.mark.parametrize(
    "partition, is_shuffled",
    [("id % 4", False), ("least(id, 3)", True), ("id % 40", True)],
)
def test_queries_are_shuffled_only_when_poorly_partitioned(
    spark, partition, is_shuffled
):
    vectors = (
        make_random_vectors(spark, 5000, 3)
        .selectExpr("*", f"INT({partition}) AS part")
        .repartitionById(40, "part")
    )
    assert ("Exchange" in get_executed_plan(neighbours(vectors))) == is_shuffled


def test_selects_largest_norm_vectors_without_shuffling_full_catalogue(spark):
    vectors = make_random_vectors(spark, 5000, 3).repartition(20).checkpoint()
    expected = sorted(collect_sorted(vectors), key=lambda row: -np.linalg.norm(row[1]))[
        :250
    ]
    records_before = get_shuffle_write_total(spark, "Records")
    top_by_norm = VectorSearch(
        vectors, limits=SearchLimits(broadcast_bytes=152_000)
    )._longest
    assert collect_sorted(top_by_norm.catalogue) == sorted(expected)
    assert get_shuffle_write_total(spark, "Records") - records_before < 2 * len(
        expected
    )
