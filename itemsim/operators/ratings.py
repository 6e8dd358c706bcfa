"""Build rating triples from parsed reviews or from the lines of a ratings file."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemsim.functions.columns import select_without_pushdown
from itemsim.functions.hashing import id_hash
from itemsim.functions.text import parse_strict_decimal, parse_strict_integer
from itemsim.operators.groups import skew_join, filter_small_groups
from itemsim.operators.ordering import assign_dense_ids
from itemsim.operators.reviews import RATING_FIELDS, IS_USABLE
from itemsim.scratch import materialise
from itemsim.session import run_concurrently

MIN_REVIEWS = 2
TRIPLE_COLUMNS = ["product_hash", "user_hash", "score_text"]
TRIPLE_SCHEMA = "product_hash INT, user_hash INT, score_text STRING"


class IndexedRatings(NamedTuple):
    """Ratings with dense ids, and the lookup tables that map them back to the original ids."""

    ratings: DataFrame
    products: DataFrame
    users: DataFrame


def with_hashes(reviews: DataFrame) -> DataFrame:
    """Add product_hash and user_hash. Ids whose hashes collide are treated as the same product or user downstream."""
    return reviews.withColumns(
        {"product_hash": id_hash("product_id"), "user_hash": id_hash("user_id")}
    )


def extract_distinct_triples(reviews: DataFrame) -> DataFrame:
    """Return the distinct (product_hash, user_hash, score_text) of usable reviews, comparing scores as strings."""
    # Filter nulls here so later joins don't infer the filter on only one branch, which would duplicate the shuffle.
    hashed = with_hashes(reviews.filter(IS_USABLE)).filter(
        "product_hash IS NOT NULL AND user_hash IS NOT NULL"
    )
    return hashed.select(*TRIPLE_COLUMNS).distinct()


def drop_sparse_products(
    triples: DataFrame, min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """Keep the distinct (product, user, score, ...) rows of the products that have at least `min_reviews`.

    The few rows to drop are matched on the whole triple, so a bestseller's rows are never brought together.
    """
    join_keys = triples.columns[:3]
    return triples.join(
        filter_small_groups(triples, join_keys[:1], min_reviews), join_keys, "left_anti"
    )


def merge_triples(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Union and deduplicate the triples, labelling each with its `origin`: stored, new or both."""
    combined = stored.selectExpr(*TRIPLE_COLUMNS, "true AS is_stored").unionByName(
        new.selectExpr(*TRIPLE_COLUMNS, "false AS is_stored")
    )
    origin = (
        F.when(F.bool_and("is_stored"), "stored")
        .when(F.bool_or("is_stored"), "both")
        .otherwise("new")
    )
    return combined.groupBy(*TRIPLE_COLUMNS).agg(origin.alias("origin"))


def index_ratings(reviews: DataFrame, min_reviews: int = MIN_REVIEWS) -> IndexedRatings:
    """Index ratings with dense ids assigned in byte order, which avoids hash collisions."""
    triples = materialise(
        drop_sparse_products(
            reviews.filter(IS_USABLE).select(*RATING_FIELDS).distinct(), min_reviews
        )
    )
    products, users = run_concurrently(
        reviews.sparkSession,
        lambda: assign_dense_ids(triples, "product_id", "product_no"),
        lambda: assign_dense_ids(triples, "user_id", "user_no"),
    )
    indexed = skew_join(
        skew_join(triples, products, "product_id", "left"), users, "user_id", "left"
    )
    ratings = indexed.select(
        "product_no", "user_no", "score_text", "product_id", "user_id"
    )
    return IndexedRatings(ratings, products, users)


def to_numeric_ratings(triples: DataFrame) -> DataFrame:
    """Return (product_hash, user_hash, rating) for the triples whose score parses as a plain decimal."""
    rating = select_without_pushdown(rating=parse_strict_decimal("score_text"))
    return triples.select("product_hash", "user_hash", rating).filter(
        "rating IS NOT NULL"
    )


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse `product,user,rating` lines into product_hash, user_hash and rating, or set `problem` to the first error."""
    return _parse_lines(
        lines,
        F.split("line_text", ",", 4),
        "rating",
        parse_strict_decimal(F.get("fields", 2)),
    )


def parse_stored_triples(lines: DataFrame) -> DataFrame:
    """Parse like `parse_rating_lines`, but keep the rest of the line as `score_text`, which only has to be non-empty."""
    return _parse_lines(
        lines,
        F.split("line_text", ",", 3),
        "score_text",
        F.nullif(F.get("fields", 2), F.lit("")),
    )


def select_valid_ratings(parsed_lines: DataFrame) -> DataFrame:
    """Return (product_hash, user_hash, rating) for the valid rating lines, keeping duplicates."""
    return parsed_lines.filter("problem IS NULL").select(
        "product_hash", "user_hash", "rating"
    )


def invalid_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the invalid lines with their `problem`, text and, where available, line number and file name."""
    location_cols = [
        column for column in ("line_no", "file_name") if column in parsed_lines.columns
    ]
    return parsed_lines.filter("problem IS NOT NULL").select(
        *location_cols, "problem", "line_text"
    )


def _parse_lines(
    lines: DataFrame, fields: Column, score_name: str, score: Column
) -> DataFrame:
    values = {
        "product_hash": parse_strict_integer(F.get("fields", 0)),
        "user_hash": parse_strict_integer(F.get("fields", 1)),
        score_name: score,
    }
    problem_sql = f"""
        CASE WHEN size(fields) < 3 THEN 'too_few_fields'
             WHEN product_hash IS NULL THEN 'bad_product'
             WHEN user_hash IS NULL THEN 'bad_user'
             WHEN {score_name} IS NULL THEN 'bad_rating'
        END AS problem"""
    validated = (
        lines.withColumn("fields", fields)
        .select("*", select_without_pushdown(**values))
        .selectExpr("*", problem_sql)
    )
    values_if_valid = [
        f"IF(problem IS NULL, {name}, NULL) AS {name}" for name in values
    ]
    return validated.selectExpr(*lines.columns, *values_if_valid, "problem")
