"""Stored factor vectors: validation, predictions and audits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemsim.functions.vectors import dot, is_nonzero_vector, is_valid_vector, length
from itemsim.operators.events import PRODUCT, USER
from itemsim.operators.groups import skew_join

RANK = 3
WIDE_RANK = 16


def filter_valid_vectors(
    factors: DataFrame, rank: int = RANK, key: str = PRODUCT
) -> DataFrame:
    """Return (id, features) for vectors with exactly `rank` finite elements. Others are treated as missing."""
    return factors.filter(is_valid_vector("features", rank)).select(
        F.col(key).alias("id"), "features"
    )


def filter_nonzero_vectors(factors: DataFrame, rank: int) -> DataFrame:
    """Return the valid product vectors, excluding zero vectors because they have no direction."""
    return filter_valid_vectors(factors, rank).filter(is_nonzero_vector("features"))


def with_predictions(
    ratings: DataFrame, products: DataFrame, users: DataFrame, rank: int = RANK
) -> DataFrame:
    """Add each rating's `prediction`, its `residual`, and a `status` indicating which vectors were missing."""
    product_vectors = filter_valid_vectors(products, rank).toDF(
        PRODUCT, "product_vector"
    )
    user_vectors = filter_valid_vectors(users, rank, USER).toDF(USER, "user_vector")
    joined = skew_join(
        skew_join(ratings, product_vectors, PRODUCT, "left"), user_vectors, USER, "left"
    )
    status = """
        CASE WHEN prediction IS NOT NULL THEN 'scored'
             WHEN user_vector IS NOT NULL THEN 'new_product'
             WHEN product_vector IS NOT NULL THEN 'new_user'
             ELSE 'both_new'
        END AS status"""
    predictions = joined.withColumn(
        "prediction", dot("product_vector", "user_vector", rank)
    )
    return predictions.selectExpr(
        *ratings.columns, "prediction", "rating - prediction AS residual", status
    )


def audit_factors(
    factors: DataFrame, rank: int, key: str, events: DataFrame
) -> DataFrame:
    """Summarise a factor table in one row: invalid and zero vector counts, norms, and coverage of rated ids."""
    norms = factors.select(
        key,
        F.when(is_valid_vector("features", rank), length("features", rank)).alias(
            "length"
        ),
    )
    rated_ids = events.select(key).dropna().distinct()
    ids = norms.selectExpr("*", "true AS stored").join(
        rated_ids.selectExpr("*", "true AS rated"), key, "full"
    )
    return ids.selectExpr(
        "count(stored) AS n_rows",
        "count(stored) - count(length) AS n_broken",
        "count_if(length = 0) AS n_zero",
        "avg(length) AS mean_length",
        "max(length) AS max_length",
        "count_if(rated AND length IS NULL) AS n_uncovered",
        "count_if(rated IS NULL AND length IS NOT NULL) AS n_unrated",
    )
