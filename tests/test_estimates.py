"""Tests for sketch-based estimates against exact results."""

from collections import Counter

import numpy as np

from itemsim.operators import rating_reports
from itemsim.queries.dump_reports import approx_distinct_reviewers
from itemsim.queries.rating_matrix import approx_activity_quantiles
from tests.support import (
    make_records,
    make_review,
    collect_sorted,
    write_rating_events,
    write_table,
)


def test_approx_distinct_reviewers_is_within_tolerance_across_cardinalities(
    spark, tmp_path
):
    user_counts = {f"P{n}": n for n in (1, 2, 7, 300, 5000, 40_000)}
    valid_reviews = [
        make_review(product, f"U{user}")
        for product, n_users in user_counts.items()
        for user in range(n_users)
    ]
    invalid_reviews = [
        None,
        "",
        make_review("P1", "unknown"),
        make_review("P2", "other", score=None),
    ]
    write_table(
        tmp_path, "review_records", make_records(valid_reviews + invalid_reviews)
    )
    write_table(tmp_path, "review_records", make_records(valid_reviews))
    estimates = collect_sorted(approx_distinct_reviewers(spark, str(tmp_path)))
    assert [product for product, _, _ in estimates] == sorted(user_counts)
    for product, n_reviews, estimate in estimates:
        assert (
            n_reviews == 2 * user_counts[product]
            and abs(estimate - user_counts[product]) <= 0.03 * user_counts[product]
        )


def test_approx_quantiles_are_observed_degrees_within_rank_error(spark, tmp_path):
    rng = np.random.default_rng(0)
    pairs = set(
        zip(
            rng.zipf(1.2, 100_000).tolist(), rng.integers(30_000, size=100_000).tolist()
        )
    )
    degrees = {
        side: np.array(list(Counter(ids).values()))
        for side, ids in zip(("product", "user"), zip(*pairs))
    }
    quantiles = collect_sorted(
        approx_activity_quantiles(
            spark, write_rating_events(tmp_path, [(*pair, None) for pair in pairs])
        )
    )
    assert [row[:2] for row in quantiles] == [
        (side, q) for side in degrees for q in rating_reports.QUANTILES
    ]
    for side, q, degree, n_ids in quantiles:
        assert n_ids == len(degrees[side]) and degree in degrees[side]
        assert (
            np.mean(degrees[side] < degree) - 0.001
            <= q
            <= np.mean(degrees[side] <= degree) + 0.001
        )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    product_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 1500 IN (1, 2, 4) THEN -2 ELSE id END AS product_hash"
    events_df = spark.range(300_000, numPartitions=7).selectExpr(
        product_expr, "IF(id < 10, 5, NULL) AS user_hash"
    )
    assert collect_sorted(rating_reports.find_heavy_hitters(events_df)) == [
        ("product", -2, 600, 300_000),
        ("product", -1, 100_000, 300_000),
        ("user", 5, 10, 10),
    ]
