"""Profiling reports for the rating matrix."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from itemsim.functions.hashing import set_fingerprint
from itemsim.operators.events import (
    UNPIVOT_SIDES_SQL,
    PAIR_KEY,
    PRODUCT,
    USER,
    filter_valid_ratings,
)
from itemsim.operators.groups import skew_join
from itemsim.scratch import materialise

QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99, 0.999)


def summarise_product_ratings(ratings: DataFrame, id_lookup: DataFrame) -> DataFrame:
    """Return counts and mean rating per rated product, with its `product_id` from `id_lookup` (null if missing)."""
    summary = ratings.groupBy(PRODUCT).agg(
        F.count("*").alias("n_ratings"),
        F.count_distinct(USER).alias("n_users"),
        F.avg("rating").alias("mean_rating"),
    )
    return summary.join(id_lookup, PRODUCT, "left").select(
        PRODUCT, "product_id", "n_ratings", "n_users", "mean_rating"
    )


def degree_histogram(pairs: DataFrame) -> DataFrame:
    """Return a histogram of product and user degrees, with buckets starting at powers of two."""
    buckets = (
        _compute_degrees(pairs)
        .groupBy(
            "side", F.expr("shiftleft(1L, length(bin(degree)) - 1)").alias("bucket")
        )
        .agg(
            F.count("*").alias("n_ids"),
            F.sum("degree").alias("n_pairs"),
            F.max("degree").alias("max_degree"),
        )
    )
    return buckets.withColumn(
        "pair_share",
        F.col("n_pairs") / F.sum("n_pairs").over(Window.partitionBy("side")),
    )


def degree_quantiles(
    pairs: DataFrame, quantiles: Sequence[float] = QUANTILES, accuracy: int = 10_000
) -> DataFrame:
    """Return approximate quantiles of product and user degrees, with a relative rank error of at most 1/`accuracy`."""
    probabilities = F.lit([float(q) for q in quantiles])
    approx_quantiles = F.percentile_approx("degree", probabilities, accuracy).alias(
        "degree"
    )
    stats = (
        _compute_degrees(pairs)
        .groupBy("side")
        .agg(probabilities.alias("q"), approx_quantiles, F.count("*").alias("n_ids"))
    )
    return stats.select("side", F.inline(F.arrays_zip("q", "degree")), "n_ids")


def find_heavy_hitters(events: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the products and users that account for at least `min_share` of the rows, with their counts.

    A frequent-items sketch yields at most 2/`min_share` candidates per side, and a second pass counts only
    these, so the long tail of ids is never shuffled.
    """

    def count_candidates(side: str, key_col: str) -> DataFrame:
        ids = events.select(F.col(key_col).alias("id")).filter("id IS NOT NULL")
        candidates = ids.freqItems(["id"], min_share / 2).select(
            F.explode("id_freqItems").alias("id_hash")
        )
        counts = (
            ids.join(F.broadcast(candidates), F.col("id") == F.col("id_hash"), "left")
            .groupBy("id_hash")
            .count()
        )
        return counts.select(
            F.lit(side).alias("side"), "id_hash", F.col("count").alias("approx_rows")
        )

    all_counts = count_candidates("product", PRODUCT).unionByName(
        count_candidates("user", USER)
    )
    totals = all_counts.withColumn(
        "total_rows", F.sum("approx_rows").over(Window.partitionBy("side"))
    )
    # Compare the share as a decimal so that a count exactly at the threshold is included.
    return totals.filter(
        f"id_hash IS NOT NULL AND approx_rows >= {min_share!r}BD * total_rows"
    )


def find_duplicate_products(events: DataFrame, min_ratings: int = 2) -> DataFrame:
    """Group products with identical (user, rating) sets by fingerprint, using the smallest product hash as group id."""
    entries = filter_valid_ratings(events).select(*PAIR_KEY, "rating").distinct()
    fingerprints = entries.groupBy(PRODUCT).agg(
        set_fingerprint(USER, "rating").alias("profile")
    )
    profiles = materialise(fingerprints.filter(F.col("profile.n") >= min_ratings))
    groups = profiles.groupBy("profile").agg(
        F.min(PRODUCT).alias("group_hash"), F.count("*").alias("group_size")
    )
    duplicates = skew_join(profiles, groups.filter("group_size > 1"), "profile")
    return duplicates.select(
        PRODUCT, "group_hash", "group_size", F.col("profile.n").alias("n_ratings")
    )


def _compute_degrees(pairs: DataFrame) -> DataFrame:
    return (
        pairs.selectExpr(UNPIVOT_SIDES_SQL)
        .groupBy("side", "id_hash")
        .agg(F.count("*").alias("degree"))
    )
