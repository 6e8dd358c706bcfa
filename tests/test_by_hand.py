"""Tests for reports and neighbour lists against hand-computed results on small tables."""

from math import sqrt

import pytest

from itemsim.queries import get_queries
from tests.support import (
    assert_close,
    make_events,
    make_records,
    make_review,
    collect_sorted,
    string_hash,
    write_table,
)

VECTORS = [
    (1, [1.0, 0.0, 0.0]),
    (2, [1.0, 0.0, 0.0]),
    (3, [2.0, 1.0, 0.0]),
    (4, [-1.0, 0.0, 0.0]),
]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query_name: str, **tables: list) -> list[tuple]:
        for table, rows in tables.items():
            write_table(tmp_path, table, rows)
        return collect_sorted(get_queries()[query_name](spark, str(tmp_path)))

    return run_query


def test_intake_report_assigns_each_record_to_one_category(run):
    texts = [
        make_review("a", "A"),
        make_review("a", "B"),
        make_review("a", "A"),
        make_review("b"),
        make_review(user="unknown"),
        None,
        "junk",
    ]
    assert run("dump_intake_report", review_records=make_records(texts)) == [
        ("books", 7, 1, 2, 1, 1, 2)
    ]


def test_framing_audit_detects_misaligned_records(run):
    lines = [*"x" * 10, "", *"x" * 8, "", *"x" * 10]
    rows = [("f", 10 * i, line) for i, line in enumerate(lines)]
    assert run("dump_framing_audit", dump_lines=rows) == [("f", 30, 3, 1, 1, 1, 200)]


def test_reconciliation_reports_unmatched_ids_on_both_sides(run):
    texts = [
        make_review("a", "A"),
        make_review("a", "B"),
        make_review("b"),
        make_review("b"),
        make_review("Aa", "A"),
        make_review("BB", "B"),
    ]
    assert run("ratings_dictionary_reconcile", review_records=make_records(texts)) == [
        (97, "a", 1, 2, "both"),
        (98, "b", 1, 0, "dictionary_only"),
        (string_hash("Aa"), None, 0, 2, "ratings_only"),
    ]


def test_product_id_variants_differ_in_case_or_whitespace(run):
    texts = [make_review(product) for product in ("p1", "P1", "P1", "P1 ", "P2")]
    expected = [("P1", 2, "P1", 3), ("P1 ", 1, "P1", 3), ("p1", 1, "P1", 3)]
    assert run("product_id_variants", review_records=make_records(texts)) == expected


def test_duplicate_listings_require_identical_profiles_of_at_least_two_ratings(run):
    ratings = [(product, user, 4.0) for product in (1, 2, 3) for user in (7, 8)]
    ratings += [(2, 7, 4.0), (3, 9, 1.0), (4, 7, 4.0), (5, 7, 4.0)]
    assert run("duplicate_listings", rating_events=make_events(ratings)) == [
        (1, 1, 2, 2),
        (2, 1, 2, 2),
    ]


def test_cosine_similarity_uses_centred_ratings(run):
    # The centred rating vectors of the products are (1, 2), (1, 0) and (-2, -2).
    ratings = [
        (1, 7, 4.0),
        (2, 7, 4.0),
        (3, 7, 1.0),
        (1, 8, 5.0),
        (2, 8, 3.0),
        (3, 8, 1.0),
    ]
    actual = run("rating_cosine_neighbours", rating_events=make_events(ratings))
    assert_close(actual, [(1, 1, 2, 2, 1 / sqrt(5)), (2, 1, 1, 2, 1 / sqrt(5))])


def test_queries_without_neighbours_fall_back_to_most_reviewed_products(run):
    assert run(
        "similar_products_with_fallback",
        product_factors=VECTORS,
        dictionary_lines=enumerate(["1,a", "4,d"]),
        query_items=enumerate(["a", "d", None]),
        rating_events=make_events(
            [(4, 7, 1.0), (4, 8, None), (2, 7, 5.0), (2, 7, 4.0), (2, 7, 3.0)]
        ),
    ) == [
        (0, 1, 3, 2.0, "model"),
        (0, 2, 2, 1.0, "model"),
        (1, 1, 2, None, "popular"),
        (2, 1, 4, None, "popular"),
        (2, 2, 2, None, "popular"),
    ]


def test_hit_rate_counts_next_product_within_top_k(run):
    wide_vectors = [(product, vector + [0.0] * 13) for product, vector in VECTORS]
    events = make_events([(product, 7, 3.0) for product in (9, 1, 2, 3, 4)])
    expected = [(1, 4, 3, 1, 0.25), *[(k, 4, 3, 2, 0.5) for k in range(2, 11)]]
    assert (
        run("neighbour_hit_rate", wide_factors=wide_vectors, rating_events=events)
        == expected
    )


def test_neighbour_support_counts_shared_users(run):
    events = make_events(
        [(1, 7, 5.0), (1, 7, 4.0), (3, 7, None), (1, 8, 5.0), (3, 8, 5.0), (2, 9, 5.0)]
    )
    actual = run("neighbour_support", product_factors=VECTORS, rating_events=events)
    assert {(row[0], row[2]): row[4] for row in actual if row[4]} == {
        (1, 3): 2,
        (3, 1): 2,
    } and len(actual) == 6


def test_neighbours_with_identical_vectors_are_deduplicated(run):
    expected = [(1, 1, 3, 2.0), (2, 1, 3, 2.0), (3, 1, 1, 2.0)]
    assert run("distinct_product_neighbours", product_factors=VECTORS) == expected
