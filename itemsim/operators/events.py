"""Views of the rating feed, which can contain duplicate rows, rating corrections and null fields."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemsim.functions.vectors import is_finite
from itemsim.scratch import materialise

PRODUCT, USER = "product_hash", "user_hash"
PAIR_KEY = [PRODUCT, USER]
UNPIVOT_SIDES_SQL = (
    "stack(2, 'product', product_hash, 'user', user_hash) AS (side, id_hash)"
)

_PAIR_NOT_NULL_SQL = "product_hash IS NOT NULL AND user_hash IS NOT NULL"


class Split(NamedTuple):
    """A train/test split of ratings, each with columns (product_hash, user_hash, rating)."""

    training: DataFrame
    held_out: DataFrame


def get_reviewed_pairs(events: DataFrame) -> DataFrame:
    """Return the distinct non-null (product, user) pairs, regardless of rating."""
    return events.filter(_PAIR_NOT_NULL_SQL).select(*PAIR_KEY).distinct()


def get_first_reviews(events: DataFrame) -> DataFrame:
    """Return the earliest `rated_at` for each (product, user) pair, ignoring rows with a null timestamp."""
    timestamped_events = events.filter(_PAIR_NOT_NULL_SQL).filter(
        "rated_at IS NOT NULL"
    )
    return timestamped_events.groupBy(*PAIR_KEY).agg(
        F.min("rated_at").alias("rated_at")
    )


def filter_valid_ratings(events: DataFrame) -> DataFrame:
    """Keep rows with a product, a user and a finite rating. Duplicates are not removed."""
    return events.filter(_PAIR_NOT_NULL_SQL).filter(is_finite("rating"))


def deduplicate_ratings(events: DataFrame) -> DataFrame:
    """Return distinct valid (rating_id, product_hash, user_hash, rating) rows. A pair may have multiple ratings."""
    return (
        filter_valid_ratings(events).select("rating_id", *PAIR_KEY, "rating").distinct()
    )


def get_latest_ratings(events: DataFrame) -> DataFrame:
    """Return the latest rating for each pair, ordering by rated_at (nulls first) and then by rating_id.

    `n_versions` counts the pair's rows, so it includes duplicates unless the input was already deduplicated.
    """
    latest = F.max(F.struct("rated_at", "rating_id", "rating")).alias("latest")
    pairs = (
        filter_valid_ratings(events)
        .groupBy(USER, PRODUCT)
        .agg(latest, F.count("*").alias("n_versions"))
    )
    return pairs.select(
        *PAIR_KEY, "latest.rating_id", "latest.rating", "latest.rated_at", "n_versions"
    )


def hold_out_latest(events: DataFrame, min_ratings: int = 5) -> Split:
    """Hold out the latest rating of every user who has at least `min_ratings` current ratings."""
    current_ratings = materialise(get_latest_ratings(events).drop("n_versions"))
    latest = F.max(F.struct("rated_at", "rating_id", PRODUCT, "rating")).alias("newest")
    active_users = (
        current_ratings.groupBy(USER)
        .agg(latest, F.count("*").alias("n"))
        .filter(F.col("n") >= min_ratings)
    )
    held_out = materialise(
        active_users.select("newest.product_hash", USER, "newest.rating")
    )
    return Split(
        current_ratings.join(held_out, PAIR_KEY, "left_anti").select(
            *PAIR_KEY, "rating"
        ),
        held_out,
    )
