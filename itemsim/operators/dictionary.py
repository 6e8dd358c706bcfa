"""The dictionary that maps product ids to and from their hashes."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemsim.functions.columns import select_without_pushdown
from itemsim.functions.hashing import id_hash
from itemsim.functions.text import parse_strict_integer
from itemsim.operators.ratings import MIN_REVIEWS
from itemsim.operators.reviews import HAS_PRODUCT_ID


class Dictionary(NamedTuple):
    """Lookup tables of (product_id, product_hash): one with a row per id, one with a row per hash."""

    by_id: DataFrame
    by_hash: DataFrame


def build_dictionary_entries(
    reviews: DataFrame, min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """Return (product_hash, product_id) for ids with at least `min_reviews` non-anonymous reviews.

    Unlike the threshold for ratings, this one includes duplicate reviews and counts colliding ids separately.
    """
    frequent_products = (
        reviews.filter(HAS_PRODUCT_ID)
        .groupBy("product_id")
        .count()
        .filter(F.col("count") >= min_reviews)
    )
    return frequent_products.select(
        id_hash("product_id").alias("product_hash"), "product_id"
    )


def parse_dictionary_lines(lines: DataFrame) -> DataFrame:
    """Parse `hash,id` lines, adding product_hash, product_id and `problem`. An id ends at its first comma."""
    fields = select_without_pushdown(
        product_hash=parse_strict_integer(F.substring_index("line_text", ",", 1)),
        product_id=F.expr("nullif(split_part(line_text, ',', 2), '')"),
    )
    parse_error = F.when(F.isnull("product_hash"), "bad_hash").when(
        F.isnull("product_id"), "no_id"
    )
    return lines.select("*", fields).withColumn("problem", parse_error)


def from_lines(parsed_lines: DataFrame) -> Dictionary:
    """Build a dictionary from parsed lines, keeping the last valid line for each id and for each hash."""
    valid_lines = parsed_lines.filter("problem IS NULL")
    return Dictionary(
        valid_lines.groupBy("product_id").agg(
            F.max_by("product_hash", "line_no").alias("product_hash")
        ),
        valid_lines.groupBy("product_hash").agg(
            F.max_by("product_id", "line_no").alias("product_id")
        ),
    )


def from_entries(entries: DataFrame) -> Dictionary:
    """Build a dictionary from entries with distinct ids, resolving hash collisions to the greatest id."""
    return Dictionary(
        entries,
        entries.groupBy("product_hash").agg(F.max("product_id").alias("product_id")),
    )


def flag_latest_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the valid lines, flagging whether each is the latest for its id and for its hash."""
    valid_lines = flagged = parsed_lines.filter("problem IS NULL").select(
        "line_no", "product_hash", "product_id"
    )
    for key, flag in (("product_id", "wins_for_id"), ("product_hash", "wins_for_hash")):
        latest_lines = (
            valid_lines.groupBy(key)
            .agg(F.max("line_no").alias("line_no"))
            .select("line_no", F.lit(True).alias(flag))
        )
        flagged = flagged.join(latest_lines, "line_no", "left").fillna({flag: False})
    return flagged


def upsert_entries(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` into `existing` by product id, adding an `action` column: inserted, updated or kept."""
    joined = existing.selectExpr("product_id", "product_hash AS stored_hash").join(
        updates, "product_id", "full"
    )
    action = """
        CASE WHEN stored_hash IS NULL THEN 'inserted'
             WHEN stored_hash <> product_hash THEN 'updated'
             ELSE 'kept'
        END AS action"""
    return joined.selectExpr(
        "product_id", "coalesce(product_hash, stored_hash) AS product_hash", action
    )
