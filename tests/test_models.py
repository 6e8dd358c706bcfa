"""Tests for ALS factor models against their optimality conditions, and for the holdout split."""

from collections import defaultdict
from math import nan

import numpy as np
import pytest

from itemsim.operators import als
from itemsim.operators.als import AlsSettings
from itemsim.operators.events import hold_out_latest
from tests.support import (
    make_events,
    create_df,
    timestamp_at_hour,
    collect_sorted,
    write_table,
    write_text,
)

RATING_SCHEMA = "product_hash BIGINT, user_hash BIGINT, rating DOUBLE"


def make_low_rank_ratings(
    n_users: int = 120, n_products: int = 30, per_user: int = 10
) -> list[tuple]:
    """Generate noisy rank-2 ratings whose product ids include the minimum and maximum 32-bit integers."""
    rng = np.random.default_rng(0)
    product_ids = [-(2**31), 2**31 - 1, *range(n_products - 2)]
    product_factors = rng.uniform(-1, 1, n_products)
    return [
        (
            product_ids[i],
            user - 5,
            float(3 + 1.5 * user_factor * product_factors[i] + rng.normal(0, 0.1)),
        )
        for user, user_factor in enumerate(rng.uniform(-1, 1, n_users))
        for i in rng.choice(n_products, per_user, replace=False)
    ]


def vectors_by_id(side) -> dict[int, np.ndarray]:
    return {row[0]: np.array(row.features) for row in side.collect()}


def assert_users_are_optimal(
    ratings: list[tuple], products: dict, users: dict, settings: AlsSettings
) -> None:
    """Assert that the loss gradient is near zero at each user vector, except at active non-negativity constraints."""
    ratings_by_user = defaultdict(list)
    for product, user, rating in ratings:
        ratings_by_user[user].append((products[product], rating))
    assert set(users) == set(ratings_by_user) and set(products) == {
        product for product, _, _ in ratings
    }
    product_matrix = np.array(list(products.values()))
    for user, rows in ratings_by_user.items():
        v, r = map(np.array, zip(*rows))
        gram, rhs = v.T @ v, v.T @ r
        if settings.implicit:
            gram = product_matrix.T @ product_matrix + v.T * r @ v
            rhs = v.T @ (1 + r)
        gradient = gram @ users[user] + settings.reg * len(rows) * users[user] - rhs
        if settings.nonnegative:
            assert min(users[user].min(), product_matrix.min()) >= 0
            gradient = np.where(users[user] > 0, gradient, np.minimum(gradient, 0))
        assert np.linalg.norm(gradient) <= 1e-3 * (1 + np.linalg.norm(rhs))


def with_hot_keys(ratings: list[tuple]) -> list[tuple]:
    return (
        ratings
        + [(3, 1000 + n, 4.0) for n in range(len(ratings))]
        + [(4, 0, 2.0)] * len(ratings)
    )


def test_fit_supports_64_bit_ids(spark):
    ratings = [*make_low_rank_ratings(10), (2**40, -(2**50), 5.0)]
    settings = AlsSettings(iterations=2)
    model = als.fit(create_df(spark, ratings, RATING_SCHEMA), settings)
    assert_users_are_optimal(ratings, *map(vectors_by_id, model), settings)


@pytest.mark.parametrize(
    "settings", [AlsSettings(), AlsSettings(iterations=12, reg=0.1)]
)
def test_model_remains_valid_after_unpersisting_all_rdds(spark, settings):
    ratings = make_low_rank_ratings(30)
    model = als.fit(create_df(spark, ratings, RATING_SCHEMA), settings)
    products = vectors_by_id(model.products)
    for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)
    assert_users_are_optimal(ratings, products, vectors_by_id(model.users), settings)


def test_holds_out_only_latest_current_rating_of_active_users(spark):
    rows = make_events(
        [(product, 1, 3.0) for product in range(4)]
        + [(product, 2, 3.0) for product in (0, 1, 2, 3, 3)]
    )
    rows += [
        (20, 9, 1, 1.0, None, timestamp_at_hour(50)),
        (21, 0, 1, 2.0, timestamp_at_hour(3), timestamp_at_hour(0)),
        (22, 8, 1, nan, timestamp_at_hour(60), timestamp_at_hour(60)),
    ]
    split = hold_out_latest(create_df(spark, rows * 2, "rating_events"))
    assert collect_sorted(split.held_out) == [(0, 1, 2.0)]
    assert split.training.count() == 8
