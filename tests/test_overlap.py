"""Tests for model-free similarity against an all-pairs reference, with heavy users and many duplicate products."""

import random
from unittest import mock

import pytest

from itemsim.operators import overlap
from itemsim.queries import rating_matrix
from tests.support import (
    assert_matches_sql,
    make_events,
    create_df,
    get_shuffle_write_total,
    write_rating_events,
    write_table,
)


@pytest.fixture(scope="module")
def skewed_feed(spark, tmp_path_factory):
    rng = random.Random(0)
    pairs = [(rng.randrange(150), rng.randrange(120)) for _ in range(450)]
    pairs += [
        (product, -user)
        for user in (1, 2, 3)
        for product in rng.sample(range(150), 170 - 30 * user)
    ]
    pairs += [(0, user) for user in range(120)]
    duplicate_product_ratings = [
        (product, user, 5.0) for product in range(200, 230) for user in (-1, 7, 8)
    ]
    data_dir = tmp_path_factory.mktemp("skewed")
    write_table(
        data_dir,
        "rating_events",
        make_events(
            [(*pair, float(rng.randint(1, 5))) for pair in pairs]
            + duplicate_product_ratings
        ),
    )
    return data_dir


@pytest.mark.parametrize(
    "name",
    ["co_review_neighbours", "rating_cosine_neighbours", "approx_co_review_pairs"],
)
def test_matches_sql_with_heavy_users_tiling_and_duplicate_products(
    spark, skewed_feed, monkeypatch, name
):
    monkeypatch.setattr(overlap, "TILE_PRODUCTS", 8)
    result = getattr(rating_matrix, name)(spark, str(skewed_feed))
    assert_matches_sql(
        result, getattr(rating_matrix, f"{name.upper()}_SQL"), skewed_feed
    )


@pytest.mark.parametrize("find", [overlap.co_review_neighbours, overlap.strong_pairs])
def test_avoids_pair_explosion_when_one_user_reviews_every_product(spark, find):
    # Generating all pairs of this user's products would produce five billion rows.
    pairs = spark.range(100_000).selectExpr(
        "id AS product_hash", "explode(array(-1, id)) AS user_hash"
    )
    result = find(
        pairs.union(create_df(spark, [(1, 2)], "product_hash BIGINT, user_hash BIGINT"))
    )
    assert {(row.n_shared, row.similarity) for row in result.collect()} == {(2, 2 / 3)}


@pytest.mark.parametrize(
    "name",
    ["co_review_neighbours", "rating_cosine_neighbours", "approx_co_review_pairs"],
)
def test_matches_sql_when_many_products_share_heavy_users(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(overlap, "TILE_PRODUCTS", 8)
    rng = random.Random(1)
    ratings = [
        (product, -user, rng.choice([1.0, 5.0]))
        for user in (1, 2, 3)
        for product in range(330 - 30 * user)
    ]
    ratings += [
        (rng.randrange(300), rng.randrange(150), float(rng.randint(1, 5)))
        for _ in range(700)
    ]
    write_table(tmp_path, "rating_events", make_events(ratings))
    result = getattr(rating_matrix, name)(spark, str(tmp_path))
    assert_matches_sql(result, getattr(rating_matrix, f"{name.upper()}_SQL"), tmp_path)


@pytest.mark.parametrize("n_busy", [2, 3])
def test_avoids_pair_explosion_when_several_users_review_every_product(
    spark, monkeypatch, n_busy
):
    n_products = 100_000
    cooccurrence_dfs = []
    original_fn = overlap._meetings

    def capture_cooccurrences(*args):
        cooccurrence_dfs.append(original_fn(*args))
        return cooccurrence_dfs[-1]

    monkeypatch.setattr(overlap, "_meetings", capture_cooccurrences)
    user_expr = f"explode(concat(sequence(-{n_busy}L, -1), array(2 * id, 2 * id + 1))) AS user_hash"
    pairs = spark.range(n_products).selectExpr("id AS product_hash", user_expr)
    ratings = pairs.selectExpr(
        "*", "DOUBLE(pmod(hash(product_hash, user_hash), 5)) AS rating"
    )
    assert overlap.strong_pairs(pairs).count() == 0
    assert (
        overlap.co_review_neighbours(pairs, k=2).filter("neighbour_hash <= 2").count()
        == 2 * n_products
    )
    assert (
        overlap.rating_cosine_neighbours(ratings, k=2)
        .filter("similarity > 0.999")
        .count()
        == 2 * n_products
    )
    assert sum(df.count() for df in cooccurrence_dfs) < 6 * n_products


def test_ratings_are_shuffled_about_twice_excluding_pairs(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng, n_users = random.Random(2), 10_000
    rows = [
        (product, user, rng.random())
        for user in range(n_users)
        for product in rng.sample(range(20), 5)
    ]
    ratings = create_df(
        spark, rows, "product_hash BIGINT, user_hash BIGINT, rating DOUBLE"
    )
    records_before = get_shuffle_write_total(spark, "Records")
    overlap.rating_cosine_neighbours(ratings).collect()
    assert get_shuffle_write_total(spark, "Records") - records_before < 3 * len(rows)


@pytest.mark.parametrize("name", ["co_review_neighbours", "rating_cosine_neighbours"])
@pytest.mark.parametrize("n_editions", [11, 14])
def test_pruned_products_are_excluded_from_neighbour_lists(
    spark, tmp_path, monkeypatch, name, n_editions
):
    monkeypatch.setattr(overlap, "TILE_PRODUCTS", 4)
    rng = random.Random(3)
    ratings = [
        (rng.randrange(40), rng.randrange(80), float(rng.randint(1, 5)))
        for _ in range(600)
    ]
    duplicate_product_ratings = [
        (200 + n, user, rating)
        for n in range(n_editions)
        for user, rating in ((7, 5.0), (8, 1.0))
    ]
    rated_once = [(300, 7, 2.0)]
    unrated = [(301, 7, None), (301, 8, float("nan"))]
    zero_norm_ratings = [
        (product, user, 3.0) for product in (302, 303, 0) for user in (100, 101)
    ]
    data_dir = write_rating_events(
        tmp_path,
        ratings + duplicate_product_ratings + rated_once + unrated + zero_norm_ratings,
    )
    result = getattr(rating_matrix, name)(spark, data_dir)
    assert_matches_sql(result, getattr(rating_matrix, f"{name.upper()}_SQL"), tmp_path)


@pytest.mark.parametrize("ratings", [[], [(1, 1, 2.0), (2, 1, 4.0)]])
def test_returns_no_neighbours_without_enough_shared_users(spark, tmp_path, ratings):
    assert (
        rating_matrix.rating_cosine_neighbours(
            spark, write_rating_events(tmp_path, ratings)
        ).collect()
        == []
    )


def test_single_cooccurrence_pairs_are_not_shuffled_as_rows(spark):
    rng = random.Random(4)
    rows = [
        (product, user, rng.random())
        for user in range(1000)
        for product in rng.sample(range(15_000), 40)
    ]
    ratings = create_df(
        spark, rows, "product_hash BIGINT, user_hash BIGINT, rating DOUBLE"
    )
    records_before = get_shuffle_write_total(spark, "Records")
    assert overlap.rating_cosine_neighbours(ratings).collect()
    # Shuffling one row per pair would write 19.5 records per rating.
    assert get_shuffle_write_total(spark, "Records") - records_before < 8 * len(rows)


def test_hot_product_cooccurrences_are_spread_across_partitions(spark):
    product_expr = "explode(array(-1, 2 * id, 2 * id + 1)) AS product_hash"
    interactions_df = spark.range(3000).selectExpr(
        "id AS user_hash", "3 AS activity", product_expr, "1D AS weight"
    )
    interactions_df = interactions_df.selectExpr(
        "*", "false AS is_open", "product_hash < 0 AS is_popular"
    )
    partition_ids_df = overlap._striped_meetings(
        interactions_df, 90_000, "int"
    ).selectExpr("spark_partition_id() AS task")
    partition_sizes = [
        row["count"] for row in partition_ids_df.groupBy("task").count().collect()
    ]
    assert sum(partition_sizes) == 9000 and max(partition_sizes) < 900


@pytest.mark.parametrize(
    "name, spacing, busy_users",
    [("co_review_neighbours", 1, ()), ("rating_cosine_neighbours", 2**32, (-1,))],
)
def test_stripes_match_sql_on_edge_case_rows_and_64_bit_ids(
    spark, tmp_path, monkeypatch, name, spacing, busy_users
):
    monkeypatch.setattr(overlap, "TILE_PRODUCTS", 6)
    monkeypatch.setattr(overlap, "MAX_POPULAR", 90)
    rng = random.Random(5)
    pairs = [(rng.randrange(-60, 60), rng.randrange(100)) for _ in range(700)]
    pairs += [(product, user) for user in busy_users for product in range(-60, 30)]
    pairs += [(product, user) for product in (0, 1) for user in range(80)]
    ratings = [
        (product * spacing, user, float(rng.randint(1, 5))) for product, user in pairs
    ]
    data_dir = write_rating_events(
        tmp_path, [*ratings, (2**50 + 3, 7, 2.0), (3, 7, None)]
    )
    with mock.patch.object(
        overlap, "_striped_meetings", wraps=overlap._striped_meetings
    ) as stripes_spy:
        result = getattr(rating_matrix, name)(spark, data_dir)
    assert stripes_spy.call_args.args[2] == ("int" if spacing == 1 else "bigint")
    assert_matches_sql(result, getattr(rating_matrix, f"{name.upper()}_SQL"), tmp_path)
