"""Streaming jobs that use a stored model to answer queries, monitor prediction error and update user vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemsim.functions.times import utc_date
from itemsim.operators import least_squares
from itemsim.operators.als import REG
from itemsim.operators.dictionary import Dictionary
from itemsim.operators.events import PRODUCT, USER
from itemsim.operators.factors import RANK, with_predictions
from itemsim.operators.search import Ranking, SearchLimits, VectorSearch
from itemsim.operators.serving import NEIGHBOUR_SCHEMA, answer_queries
from itemsim.scratch import spill, spill_counting
from itemsim.session import MAX_BROADCAST_BYTES
from itemsim.sources.models import read_factors, read_product_vectors
from itemsim.sources.tables import stream_table
from itemsim.sources.text import read_dictionary
from itemsim.sources.versioned import VersionedTable
from itemsim.streaming.ratings import read_rating_stream
from itemsim.streaming.runner import (
    start_merge_stream,
    await_streams,
    start_write_stream,
)

ERROR_SCHEMA = (
    "received_on DATE, n_ratings BIGINT, n_scored BIGINT, rmse DOUBLE, mae DOUBLE,"
    " squared_error DOUBLE, absolute_error DOUBLE"
)

_N_SALTS = 32


def stream_answers(
    spark: SparkSession,
    products: str,
    dictionary_file: str,
    queries: str,
    output: str,
    rank: int = RANK,
    ranking: Ranking = Ranking(),
    interval: str | None = None,
) -> DataFrame:
    """Append each query's similar products exactly once. Queries for unknown or untrained products go to `skipped`."""
    table = VersionedTable(spark, output, NEIGHBOUR_SCHEMA)
    # Even small batches reuse the index built by the first batch instead of scanning the catalogue.
    limits = SearchLimits(broadcast_queries=-1)
    search = VectorSearch(
        spill(read_product_vectors(spark, products, rank)), ranking, limits
    )
    dictionary = Dictionary(*map(spill, read_dictionary(spark, dictionary_file)))

    def answer_batch(version: int, batch_df: DataFrame) -> None:
        answers = answer_queries(batch_df, dictionary, search)
        table.commit(version, answers.neighbours, skipped=answers.skipped)

    await_streams(
        start_merge_stream(
            stream_table(spark, queries, "query_items"), table, answer_batch, interval
        )
    )
    return table.read()


def stream_errors(
    spark: SparkSession,
    events: str,
    products: str,
    users: str,
    output: str,
    rank: int = RANK,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the stored model's error metrics per UTC arrival date, to show when it needs retraining."""
    table = VersionedTable(spark, output, ERROR_SCHEMA, key=["received_on"])
    model = read_factors(spark, products, users)

    def upsert_metrics(version: int, batch_df: DataFrame) -> None:
        by_day = with_predictions(batch_df, *model, rank).groupBy(
            utc_date("received_at").alias("received_on")
        )
        totals_df = by_day.agg(
            F.count("*").alias("n_ratings"),
            F.count("residual").alias("n_scored"),
            F.sum(F.col("residual") * F.col("residual")).alias("squared_error"),
            F.sum(F.abs("residual")).alias("absolute_error"),
        )
        metric_exprs = (
            "sqrt(squared_error / n_scored) AS rmse",
            "absolute_error / n_scored AS mae",
        )
        table.commit(
            version, _add_stored_totals(table, totals_df).selectExpr("*", *metric_exprs)
        )

    await_streams(
        start_merge_stream(
            read_rating_stream(spark, events), table, upsert_metrics, interval
        )
    )
    return table.read().drop("squared_error", "absolute_error")


def stream_user_factors(
    spark: SparkSession,
    events: str,
    products: str,
    output: str,
    rank: int = RANK,
    reg: float = REG,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally fit each user's vector to their ratings so far, holding the product vectors fixed.

    The output is a user factor table that also stores each vector in double precision, as f1, f2, ... Each user's
    normal equations are running sums in the state store, so a batch updates them without reading earlier ratings or
    other users.
    """
    feature_cols = least_squares.elements(rank)
    feature_schema = ", ".join(f"{name} DOUBLE" for name in feature_cols)
    schema = (
        f"user_hash BIGINT, n_ratings BIGINT, features ARRAY<FLOAT>, {feature_schema}"
    )
    table = VersionedTable(spark, output, schema, key=[USER])
    product_vectors_df = least_squares.spread_features(
        read_product_vectors(spark, products, rank), PRODUCT, rank
    )
    equations_df = least_squares.normal_equations(
        _with_vectors(read_rating_stream(spark, events), product_vectors_df), USER, rank
    )
    user_factors_df = least_squares.solve(equations_df, rank, reg).select(
        USER, "n_ratings", *feature_cols
    )
    await_streams(
        start_write_stream(
            user_factors_df.withColumn(
                "features", F.array(*feature_cols).cast("array<float>")
            ),
            table,
            interval,
        )
    )
    return table.read().drop("features")


def _with_vectors(ratings: DataFrame, vectors_df: DataFrame) -> DataFrame:
    """Join a rating stream to product vectors.

    Spark doesn't handle skew in streaming joins, so broadcast the vectors if they fit and salt the join key otherwise.
    """
    vectors_df, n_vectors = spill_counting(vectors_df)
    if 8 * n_vectors * len(vectors_df.columns) <= MAX_BROADCAST_BYTES:
        return ratings.join(F.broadcast(vectors_df), PRODUCT)
    salted_df = vectors_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(_N_SALTS - 1)))
    )
    return ratings.withColumn(
        "salt", F.pmod(F.hash("rating_id"), F.lit(_N_SALTS))
    ).join(salted_df, [PRODUCT, "salt"])


def _add_stored_totals(table: VersionedTable, totals_df: DataFrame) -> DataFrame:
    """Add a batch's daily totals to those stored for the same days. The table has one row per day."""
    if not table.versions():
        return totals_df
    totals_df = spill(totals_df)
    sum_exprs = [F.sum(name).alias(name) for name in totals_df.drop(*table.key).columns]
    stored_df = (
        table.read()
        .join(totals_df, list(table.key), "left_semi")
        .select(*totals_df.columns)
    )
    return totals_df.unionByName(stored_df).groupBy(*table.key).agg(*sum_exprs)
