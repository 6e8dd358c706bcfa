"""Retrain as ratings accumulate, and publish a candidate only if it outperforms the serving model."""

from pyspark.sql import DataFrame, SparkSession

from itemsim.operators.als import AlsSettings, FactorModel, fit_matrix
from itemsim.operators.alternation import RatingMatrix
from itemsim.operators.evaluation import Errors, held_out_errors
from itemsim.operators.events import hold_out_latest
from itemsim.operators.factors import filter_valid_vectors
from itemsim.operators.neighbour_lists import as_neighbour_table
from itemsim.operators.search import neighbours
from itemsim.session import run_concurrently
from itemsim.sources.models import read_factors
from itemsim.sources.tables import SCHEMAS, create_summary_df
from itemsim.sources.versioned import VersionedTable
from itemsim.streaming.ratings import read_rating_stream
from itemsim.streaming.runner import start_merge_stream, await_streams

TRIAL_SCHEMA = (
    "batch_no BIGINT, n_ratings BIGINT, n_scored BIGINT, serving_rmse DOUBLE, candidate_rmse DOUBLE,"
    " is_published BOOLEAN"
)


def trials_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the trials table, with one row per retraining run.

    The commit for a published model also contains its `products`, `users` and `neighbours`.
    """
    return VersionedTable(spark, f"{output}/trials", TRIAL_SCHEMA)


def get_serving_folder(trials: VersionedTable) -> str | None:
    """Return the directory of the latest published model and neighbour lists, or None if there is none."""
    version = (
        trials.read().selectExpr("max(batch_no) FILTER (WHERE is_published)").first()[0]
    )
    return None if version is None else trials.folder(version)


def stream_retraining(
    spark: SparkSession,
    events: str,
    products: str,
    users: str,
    output: str,
    settings: AlsSettings = AlsSettings(iterations=10, reg=0.1),
    growth: float = 0.2,
    interval: str | None = None,
) -> DataFrame:
    """Train a candidate whenever the rating count grows by more than the fraction `growth`, and return the trial log.

    The candidate and serving models are evaluated on the same held-out ratings. A model falls back to the mean when a
    vector is missing, so lost coverage counts as error. A candidate with a lower RMSE is published and becomes the
    serving model. `products` and `users` give the initial serving model, which must have the same rank.
    """
    ratings_table = VersionedTable(spark, f"{output}/ratings", SCHEMAS["rating_events"])
    trials = trials_table(spark, output)

    def run_trial(version: int, ratings_df: DataFrame, n_ratings: int) -> None:
        serving_dir = get_serving_folder(trials)
        factor_paths = (
            (f"{serving_dir}/products", f"{serving_dir}/users")
            if serving_dir
            else (products, users)
        )
        candidate, serving_errors, candidate_errors = _train_and_evaluate_candidate(
            ratings_df, read_factors(spark, *factor_paths), settings
        )
        should_publish = (
            candidate_errors.n_scored > 0
            and candidate_errors.overall_rmse < serving_errors.overall_rmse
        )
        trial_row = (
            version,
            n_ratings,
            candidate_errors.n_scored,
            serving_errors.overall_rmse,
            candidate_errors.overall_rmse,
            should_publish,
        )
        release_tables = (
            _build_release_tables(candidate, settings.rank) if should_publish else {}
        )
        trials.commit(
            version,
            create_summary_df(spark, [trial_row], TRIAL_SCHEMA),
            **release_tables,
        )

    def process_batch(version: int, batch_df: DataFrame) -> None:
        n_stored = (
            spark.read.parquet(f"{ratings_table.folder(version - 1)}/total").first()[0]
            if version
            else 0
        )
        n_ratings = n_stored + batch_df.count()
        n_at_last_trial = trials.read().selectExpr("max(n_ratings)").first()[0] or 0
        if n_ratings > (1 + growth) * n_at_last_trial:
            run_trial(version, ratings_table.read().unionByName(batch_df), n_ratings)
        ratings_table.commit(
            version,
            batch_df,
            total=create_summary_df(spark, [(n_ratings,)], "n_ratings BIGINT"),
        )

    await_streams(
        start_merge_stream(
            read_rating_stream(spark, events), ratings_table, process_batch, interval
        )
    )
    return trials.read()


def _train_and_evaluate_candidate(
    ratings_df: DataFrame, serving_model: FactorModel, settings: AlsSettings
) -> tuple[FactorModel, Errors, Errors]:
    """Train a candidate and return (candidate, serving errors, candidate errors), evaluated on held-out ratings."""
    split = hold_out_latest(ratings_df)
    with RatingMatrix(split.training) as matrix:
        candidate, serving_errors = run_concurrently(
            ratings_df.sparkSession,
            lambda: fit_matrix(matrix, settings),
            lambda: held_out_errors(
                serving_model, settings.rank, split.held_out, matrix.mean
            ),
        )
        return (
            candidate,
            serving_errors,
            held_out_errors(candidate, settings.rank, split.held_out, matrix.mean),
        )


def _build_release_tables(model: FactorModel, rank: int) -> dict[str, DataFrame]:
    neighbours_df = as_neighbour_table(
        neighbours(filter_valid_vectors(model.products, rank))
    )
    return {
        "products": model.products,
        "users": model.users,
        "neighbours": neighbours_df,
    }
