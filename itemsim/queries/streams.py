"""Streaming queries. Each processes all available input and returns the table it maintains."""

from pyspark.sql import DataFrame, SparkSession

from itemsim.operators.factors import WIDE_RANK
from itemsim.queries.sql_parts import (
    EVENTS_CTES,
    PREDICTIONS_CTES,
    REVIEWS_CTES,
    similar_products_sql,
    ridge_regression_sql,
    valid_vectors_sql,
)
from itemsim.scratch import scratch_path
from itemsim.sources.tables import table_path, table_paths
from itemsim.streaming import model, ratings, retraining, reviews


def stream_ratings_preprocess(spark: SparkSession, folder: str) -> DataFrame:
    """Convert incoming records to rating triples, emitted once their product reaches the minimum count."""
    return reviews.stream_ratings(
        spark, table_path(folder, "review_records"), scratch_path(spark, "ratings")
    )


STREAM_RATINGS_PREPROCESS_SQL = f"""
    WITH {REVIEWS_CTES}
    SELECT * FROM triples QUALIFY count(*) OVER (PARTITION BY product_hash) >= 2"""


def stream_id_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the id dictionary, recording when each product reached the minimum review count."""
    return reviews.stream_dictionary(
        spark, table_path(folder, "review_records"), scratch_path(spark, "dictionary")
    )


STREAM_ID_DICTIONARY_SQL = f"""
    WITH {REVIEWS_CTES}
    SELECT product_id, product_hash, count(*) AS n_reviews, list(received_at ORDER BY received_at)[2] AS qualified_at
    FROM reviews JOIN entries USING (product_id) WHERE NOT is_anonymous GROUP BY 1, 2"""


def stream_intake_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Count incoming anonymous, malformed and usable records per hour."""
    return reviews.stream_intake_counts(
        spark, table_path(folder, "review_records"), scratch_path(spark, "intake")
    )


STREAM_INTAKE_MONITOR_SQL = f"""
    WITH {REVIEWS_CTES}
    SELECT to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start, count(*) AS n_records,
           count(*) FILTER (is_anonymous) AS n_anonymous,
           count(*) FILTER (NOT is_anonymous AND (product_id || user_id || score_text) IS NULL) AS n_malformed,
           n_records - n_anonymous - n_malformed AS n_usable
    FROM reviews GROUP BY 1"""


def stream_latest_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the latest rating per user and product, handling duplicate, corrected and out-of-order events."""
    return ratings.stream_current_ratings(
        spark, table_path(folder, "rating_events"), scratch_path(spark, "current")
    )


STREAM_LATEST_RATINGS_SQL = f"""
    WITH {EVENTS_CTES}
    SELECT product_hash, user_hash, rating_id, rating, rated_at, n_versions FROM latest"""


def stream_daily_product_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's daily rating count and mean by event time, counting very late events separately."""
    return ratings.stream_daily_ratings(
        spark, table_path(folder, "rating_events"), scratch_path(spark, "daily")
    )


STREAM_DAILY_PRODUCT_RATINGS_SQL = f"""
    WITH {EVENTS_CTES},
    dated AS (
        SELECT *, received_at > rated_at + INTERVAL 168 HOURS AS late FROM observations WHERE rated_at IS NOT NULL)
    SELECT product_hash, (rated_at AT TIME ZONE 'UTC')::DATE AS rated_on, count(*) FILTER (NOT late) AS n_ratings,
           avg(rating) FILTER (NOT late) AS mean_rating, count(*) FILTER (late) AS n_late
    FROM dated GROUP BY 1, 2"""


def stream_similar_products(spark: SparkSession, folder: str) -> DataFrame:
    """Serve incoming product queries from the stored wide model."""
    factors_path, dictionary_path, queries_path = table_paths(
        folder, "wide_factors", "dictionary_lines", "query_items"
    )
    return model.stream_answers(
        spark,
        factors_path,
        dictionary_path,
        queries_path,
        scratch_path(spark, "answers"),
        WIDE_RANK,
    )


STREAM_SIMILAR_PRODUCTS_SQL = similar_products_sql("wide_factors", 16)


def stream_model_error(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the stored model's daily RMSE and MAE on incoming ratings."""
    events_path, product_factors_path, user_factors_path = table_paths(
        folder, "rating_events", "product_factors", "user_factors"
    )
    return model.stream_errors(
        spark,
        events_path,
        product_factors_path,
        user_factors_path,
        scratch_path(spark, "errors"),
    )


STREAM_MODEL_ERROR_SQL = f"""
    WITH {EVENTS_CTES}, {PREDICTIONS_CTES}
    SELECT (received_at AT TIME ZONE 'UTC')::DATE AS received_on, count(*) AS n_ratings, count(prediction) AS n_scored,
           sqrt(avg(pow(prediction - rating, 2))) AS rmse, avg(abs(prediction - rating)) AS mae
    FROM predictions GROUP BY 1"""


def stream_user_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Refit each user's vector against the stored product vectors as their ratings arrive."""
    events_path, product_factors_path = table_paths(
        folder, "rating_events", "product_factors"
    )
    return model.stream_user_factors(
        spark, events_path, product_factors_path, scratch_path(spark, "users")
    )


STREAM_USER_VECTORS_SQL = f"""
    WITH {EVENTS_CTES},
    kept AS (SELECT * FROM observations JOIN {valid_vectors_sql("product_factors", 3)} ON id = product_hash)
    SELECT * FROM {ridge_regression_sql("kept", "user_hash")}"""


def stream_model_retrain(spark: SparkSession, folder: str) -> DataFrame:
    """Retrain on incoming ratings and return a log of both models' errors and whether new neighbours were published."""
    events_path, product_factors_path, user_factors_path = table_paths(
        folder, "rating_events", "product_factors", "user_factors"
    )
    return retraining.stream_retraining(
        spark,
        events_path,
        product_factors_path,
        user_factors_path,
        scratch_path(spark, "retraining"),
    )
