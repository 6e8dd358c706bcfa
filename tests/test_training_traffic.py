"""ALS iterations must shuffle only factor vectors, not ratings or per-ID normal equations."""

from contextlib import contextmanager
from unittest import mock

import numpy as np
import pytest

from itemsim.operators import als
from itemsim.operators.als import AlsSettings
from itemsim.streaming.retraining import stream_retraining
from tests.support import make_events, create_df, write_table
from tests.test_models import RATING_SCHEMA, make_low_rank_ratings, vectors_by_id

N_IDS, N_PARTITIONS, ITERATIONS = 2000, 4, 5
RATINGS = make_low_rank_ratings(N_IDS // 2, N_IDS // 2, per_user=8)


@pytest.fixture
def feed(spark, tmp_path) -> str:
    return write_table(tmp_path, "rating_events", make_events(RATINGS))


@contextmanager
def shuffling_only_vectors(spark, *ranks: int):
    """Assert shuffle writes stay within a few copies of the ratings plus each vector once per partition per iteration."""
    executor_metrics = (
        spark.sparkContext._jsc.sc()
        .env()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
    )
    shuffle_counter = executor_metrics.metricRegistry().counter("shuffleBytesWritten")
    bytes_before = shuffle_counter.getCount()
    yield
    shuffle_bytes = shuffle_counter.getCount() - bytes_before
    assert (
        0
        < shuffle_bytes
        < 200 * len(RATINGS) + ITERATIONS * N_PARTITIONS * N_IDS * 8 * sum(ranks)
    )


def test_fit_handles_empty_blocks(spark):
    ratings_df = create_df(spark, [(1, 1, 4.0), (1, 2, 3.0)] * 4, RATING_SCHEMA)
    model = als.fit(ratings_df, AlsSettings(iterations=2))
    product_factors, user_factors = map(vectors_by_id, model)
    assert [
        product_factors[1] @ user_factors[user] for user in (1, 2)
    ] == pytest.approx([4, 3], abs=0.1)


def test_implicit_als_shuffles_only_vectors(spark):
    with shuffling_only_vectors(spark, 8):
        model = als.fit(
            create_df(spark, RATINGS, RATING_SCHEMA),
            AlsSettings(8, ITERATIONS, implicit=True),
        )
        assert model.users.count() == N_IDS // 2


def test_nonnegative_als_shuffles_only_vectors(spark):
    with shuffling_only_vectors(spark, 3):
        model = als.fit(
            create_df(spark, RATINGS, RATING_SCHEMA),
            AlsSettings(3, ITERATIONS, 0.1, nonnegative=True),
        )
        assert model.users.filter("array_min(features) >= 0").count() == N_IDS // 2


def test_stream_retraining_shuffles_only_vectors(spark, tmp_path, feed, output):
    factor_paths = [
        write_table(tmp_path, name, [(1, [1, 1, 1])])
        for name in ("product_factors", "user_factors")
    ]
    with shuffling_only_vectors(spark, 3):
        trials_df = stream_retraining(
            spark, feed, *factor_paths, output, AlsSettings(3, ITERATIONS, 0.1)
        )
        assert trials_df.first().n_ratings == len(RATINGS)


@pytest.mark.parametrize("repeated", [[], [(0, [3.0, 2.0, 1.0])]])
def test_stored_factors_are_joined_to_ratings_only_with_duplicate_ids(spark, repeated):
    ratings = make_low_rank_ratings(40)
    factor_rows = [
        (factor_id, [1.0, factor_id / 4, factor_id % 3]) for factor_id in range(40)
    ] + repeated
    factors_df = create_df(spark, factor_rows, "product_factors")
    with mock.patch.object(
        als, "normal_equations", wraps=als.normal_equations
    ) as normal_equations_spy:
        model = als.fit_from(
            create_df(spark, ratings, RATING_SCHEMA), factors_df, AlsSettings()
        )
    assert normal_equations_spy.called == bool(repeated)
    initial_factors = factor_rows + [
        (factor_id, [1.0, 1.0, 1.0]) for factor_id in (-(2**31), 2**31 - 1)
    ]
    user_rows = model.users.collect()
    assert len(user_rows) == 40
    for user, n_ratings, *actual_vector in user_rows:
        rows = [
            (v, r)
            for product, rating_user, r in ratings
            for factor_id, v in initial_factors
            if (product, rating_user) == (factor_id, user)
        ]
        v, r = map(np.array, zip(*rows))
        assert n_ratings == len(r)
        assert actual_vector == pytest.approx(
            np.linalg.solve(v.T @ v + 0.01 * len(r) * np.eye(3), v.T @ r), abs=1e-9
        )
