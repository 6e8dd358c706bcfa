"""Matrix factorisation by alternating least squares (ALS).

Iterations run over pre-partitioned rating blocks, so only factor vectors are shuffled. One-off steps aggregate
each id's normal equations with a groupBy instead. Initialisation is the same regardless of input size.
"""

import logging
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemsim.operators.alternation import RatingMatrix
from itemsim.operators.events import PRODUCT, USER
from itemsim.operators.factors import RANK, filter_valid_vectors
from itemsim.operators.groups import skew_join
from itemsim.operators.least_squares import (
    elements,
    gather_features,
    gram_triangle,
    normal_equations,
    solve,
    solve_sums,
    spread_features,
    term_arrays,
    term_sums,
)
from itemsim.operators.rating_blocks import Rule
from itemsim.scratch import materialise
from itemsim.session import run_concurrently

log = logging.getLogger(__name__)

REG = 0.01


@dataclass(frozen=True)
class AlsSettings:
    """ALS hyperparameters. The regularisation for each id is `reg` times its number of ratings.

    With `implicit`, ratings must be positive: a rating r has preference 1 with confidence 1 + r, and every
    unobserved user-product pair has preference 0 with confidence 1.
    """

    rank: int = RANK
    iterations: int = 1
    reg: float = REG
    implicit: bool = False
    nonnegative: bool = False
    seed: int = 0

    def __post_init__(self) -> None:
        if self.rank < 1 or self.iterations < 1 or not self.reg > 0:
            raise ValueError("rank, iterations and reg must be positive")


class FactorModel(NamedTuple):
    """Product and user factor tables. Fitted tables also include `n_ratings` for each id."""

    products: DataFrame
    users: DataFrame


def fit(ratings: DataFrame, settings: AlsSettings = AlsSettings()) -> FactorModel:
    """Fit `features` to (product_hash, user_hash, rating); each iteration solves for products and then users.

    Initialisation is random, but deterministic for a given seed and set of ratings.
    """
    with RatingMatrix(ratings) as matrix:
        return (
            _fit_single_iteration(matrix, settings)
            if settings.iterations == 1
            else fit_matrix(matrix, settings)
        )


def fit_matrix(matrix: RatingMatrix, settings: AlsSettings) -> FactorModel:
    """Fit a model like `fit`, using a prepared rating matrix that can be reused across fits."""
    return _fit_shared_run(matrix, [settings])[settings]


def group_settings_by_run(candidates: Sequence[AlsSettings]) -> list[list[AlsSettings]]:
    """Group settings that differ only in iteration count, so each group can share one training run."""
    runs = defaultdict(list)
    for settings in candidates:
        runs[replace(settings, iterations=1)].append(settings)
    return list(runs.values())


def fit_all(
    matrix: RatingMatrix, candidates: Sequence[AlsSettings]
) -> dict[AlsSettings, FactorModel]:
    """Fit a model for each candidate concurrently. Candidates that differ only in iteration count share a run."""
    models_by_run = run_concurrently(
        matrix.ratings.sparkSession,
        *[
            partial(_fit_shared_run, matrix, group)
            for group in group_settings_by_run(candidates)
        ],
    )
    return {
        settings: model
        for models in models_by_run
        for settings, model in models.items()
    }


def fit_from(
    ratings: DataFrame, product_factors: DataFrame, settings: AlsSettings
) -> FactorModel:
    """Fit f1, f2, ... with a warm start from stored product vectors (all ones if missing), solving for users first.

    The new factors stay aligned with the stored ones, which keeps lists and segments stable between runs.
    """
    stored_factors = spread_features(
        filter_valid_vectors(product_factors, settings.rank), PRODUCT, settings.rank
    )
    with RatingMatrix(ratings) as matrix:
        blocks, key, last_step = matrix.blocks(), PRODUCT, 2 * settings.iterations
        initial_factors = (
            blocks.ids(PRODUCT)
            .join(stored_factors, PRODUCT, "left")
            .fillna(1.0, elements(settings.rank))
        )
        if not stored_factors.groupBy(PRODUCT).count().filter("count > 1").isEmpty():
            # Blocks require one vector per id. With duplicates, run the first step as a join so they all contribute.
            initial_factors, key, last_step = (
                _solve_users(matrix, initial_factors, settings),
                USER,
                last_step - 1,
            )
        factors_by_step = blocks.alternate(
            initial_factors,
            key,
            _build_update_rule(settings),
            [last_step - 1, last_step],
        )
        return FactorModel(factors_by_step[last_step], factors_by_step[last_step - 1])


def fold_in_products(
    ratings: DataFrame,
    model: FactorModel,
    settings: AlsSettings = AlsSettings(),
    min_ratings: int = 2,
) -> DataFrame:
    """Compute (product_hash, n_ratings, f1, f2, ...) for products without a vector, from their users' vectors."""
    known_products = filter_valid_vectors(model.products, settings.rank).select(
        F.col("id").alias(PRODUCT)
    )
    users = spread_features(
        filter_valid_vectors(model.users, settings.rank, USER), USER, settings.rank
    )
    new_product_ratings = skew_join(
        skew_join(ratings, known_products, PRODUCT, "left_anti"), users, USER
    )
    return _solve_side(
        new_product_ratings, _compute_gram_matrix(users, settings), PRODUCT, settings
    ).filter(F.col("n_ratings") >= min_ratings)


def _fit_shared_run(
    matrix: RatingMatrix, stops: Sequence[AlsSettings]
) -> dict[AlsSettings, FactorModel]:
    """Train once and return a model snapshot for each of `stops`, which must differ only in iteration count."""
    run_settings = max(stops, key=lambda settings: settings.iterations)
    log.info("fitting %d ratings: %s", matrix.size, run_settings)
    blocks = matrix.blocks()
    last_steps = {settings: 2 * settings.iterations for settings in stops}
    initial_factors = _with_initial_user_factors(blocks.ids(USER), run_settings)
    output_steps = {step - offset for step in last_steps.values() for offset in (0, 1)}
    factors_by_step = blocks.alternate(
        initial_factors, USER, _build_update_rule(run_settings), output_steps
    )
    return {
        settings: _to_factor_model(
            factors_by_step[step - 1], factors_by_step[step], settings.rank
        )
        for settings, step in last_steps.items()
    }


def _fit_single_iteration(matrix: RatingMatrix, settings: AlsSettings) -> FactorModel:
    """Run one ALS iteration without rating blocks, which are not worth building for a single iteration."""
    ratings_with_factors = _with_initial_user_factors(matrix.ratings, settings)
    gram = _compute_gram_matrix(
        ratings_with_factors.select(USER, *elements(settings.rank)).distinct(), settings
    )
    products = materialise(_solve_side(ratings_with_factors, gram, PRODUCT, settings))
    return _to_factor_model(
        products,
        _solve_users(matrix, products.drop("n_ratings"), settings),
        settings.rank,
    )


def _to_factor_model(products: DataFrame, users: DataFrame, rank: int) -> FactorModel:
    return FactorModel(
        gather_features(products, PRODUCT, rank), gather_features(users, USER, rank)
    )


def _with_initial_user_factors(rows: DataFrame, settings: AlsSettings) -> DataFrame:
    """Add initial user factors to each row, as a unit vector derived only from the user hash and the seed."""
    factor_cols = elements(settings.rank)
    random_values = [
        F.xxhash64(F.col(USER).cast("bigint"), F.lit(f"{settings.seed}-{name}")) + 0.5
        for name in factor_cols
    ]
    unnormalised = rows.withColumns(
        dict(
            zip(
                factor_cols,
                map(F.abs, random_values) if settings.nonnegative else random_values,
            )
        )
    )
    norm_sql = f"sqrt({' + '.join(f'{name} * {name}' for name in factor_cols)})"
    return unnormalised.selectExpr(
        *rows.columns, *[f"{name} / {norm_sql} AS {name}" for name in factor_cols]
    )


def _build_update_rule(settings: AlsSettings) -> Rule:
    """Build the update rule for rating blocks, equivalent to `_solve_side`."""
    rank = settings.rank
    solver = partial(
        solve_sums, rank=rank, reg=settings.reg, nonnegative=settings.nonnegative
    )
    rule = Rule(elements(rank), len(term_sums(rank)), term_arrays, solver)
    if not settings.implicit:
        return rule
    return rule._replace(
        terms=lambda vectors, counts, totals: term_arrays(
            vectors, totals, counts + totals
        ),
        summary=lambda vectors: (vectors @ vectors.T)[np.triu_indices(rank)],
    )


def _solve_users(
    matrix: RatingMatrix, products: DataFrame, settings: AlsSettings
) -> DataFrame:
    return _solve_side(
        matrix.joined(products, PRODUCT),
        _compute_gram_matrix(products, settings),
        USER,
        settings,
    )


def _compute_gram_matrix(vectors: DataFrame, settings: AlsSettings) -> Sequence[float]:
    """Return the Gram matrix triangle that accounts for unobserved pairs in implicit ALS, or () in explicit ALS."""
    return (
        vectors.select(gram_triangle(settings.rank)).first()[0]
        if settings.implicit
        else ()
    )


def _solve_side(
    ratings: DataFrame, gram: Sequence[float], key: str, settings: AlsSettings
) -> DataFrame:
    """Solve for each key's vector, given ratings joined to the other side's vectors and that side's Gram matrix."""
    terms = {"weight": "rating", "target": "(1 + rating)"} if settings.implicit else {}
    equations = normal_equations(ratings, key, settings.rank, **terms)
    solved = solve(equations, settings.rank, settings.reg, settings.nonnegative, gram)
    return solved.select(key, "n_ratings", *elements(settings.rank))
