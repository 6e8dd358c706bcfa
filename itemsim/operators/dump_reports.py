"""Data quality reports on parsed reviews: what the preprocessing rules keep, drop and merge."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemsim.functions.hashing import id_hash
from itemsim.operators.dictionary import build_dictionary_entries
from itemsim.operators.groups import skew_join, filter_small_groups
from itemsim.operators.ratings import (
    MIN_REVIEWS,
    TRIPLE_COLUMNS,
    extract_distinct_triples,
    with_hashes,
)
from itemsim.operators.reviews import HAS_PRODUCT_ID, RATING_FIELDS, IS_USABLE
from itemsim.scratch import materialise

CANDIDATE_MINIMUMS = (1, 2, 3, 5, 10, 20, 50, 100)


def intake_report(reviews: DataFrame, min_reviews: int = MIN_REVIEWS) -> DataFrame:
    """Count the anonymous, malformed, duplicate, sparse-product and retained records in each dump.

    A triple is attributed to the dump of its earliest record; duplicates and sparsity are evaluated across all dumps.
    """
    status = (
        F.when(F.col("is_anonymous"), "anonymous")
        .when(F.expr(IS_USABLE), "usable")
        .otherwise("malformed")
    )
    records = materialise(
        with_hashes(reviews).select(
            "record_id", "dump_name", status.alias("mark"), *TRIPLE_COLUMNS
        )
    )
    triples = records.filter("mark = 'usable'").groupBy(
        "user_hash", "product_hash", "score_text"
    )
    distinct_triples = triples.agg(
        F.min_by("dump_name", "record_id").alias("dump_name")
    )
    labels = (
        records.select("dump_name", "mark")
        .unionByName(distinct_triples.selectExpr("dump_name", "'first' AS mark"))
        .unionByName(
            filter_small_groups(
                distinct_triples, ["product_hash"], min_reviews
            ).selectExpr("dump_name", "'sparse' AS mark")
        )
    )
    n_anonymous, n_malformed, n_usable, n_distinct, n_sparse = (
        F.count_if(F.col("mark") == label)
        for label in ("anonymous", "malformed", "usable", "first", "sparse")
    )
    return labels.groupBy("dump_name").agg(
        (n_anonymous + n_malformed + n_usable).alias("n_records"),
        n_anonymous.alias("n_anonymous"),
        n_malformed.alias("n_malformed"),
        (n_usable - n_distinct).alias("n_repeated"),
        n_sparse.alias("n_sparse"),
        (n_distinct - n_sparse).alias("n_kept"),
    )


def reconcile(reviews: DataFrame, min_reviews: int = MIN_REVIEWS) -> DataFrame:
    """Report whether each product hash qualifies for the ratings, the dictionary or both; their thresholds differ."""
    reviews_with_id = materialise(
        reviews.filter(HAS_PRODUCT_ID).select(*RATING_FIELDS, "is_anonymous")
    )
    rated_products = (
        extract_distinct_triples(reviews_with_id)
        .groupBy("product_hash")
        .count()
        .filter(F.col("count") >= min_reviews)
    )
    dictionary_products = (
        build_dictionary_entries(reviews_with_id, min_reviews)
        .groupBy("product_hash")
        .agg(F.max("product_id").alias("product_id"), F.count("*").alias("ids"))
    )
    return dictionary_products.join(rated_products, "product_hash", "full").select(
        "product_hash",
        "product_id",
        F.zeroifnull("ids").alias("n_ids"),
        F.zeroifnull("count").alias("n_ratings"),
        F.when(F.isnull("ids"), "ratings_only")
        .when(F.isnull("count"), "dictionary_only")
        .otherwise("both")
        .alias("status"),
    )


def hash_ids(reviews: DataFrame) -> DataFrame:
    """Return each product id and user id in the usable reviews, with its hash and review count."""
    ids = reviews.filter(IS_USABLE).selectExpr(
        "stack(2, 'product', product_id, 'user', user_id) AS (kind, id_text)"
    )
    counts = ids.groupBy("kind", "id_text").agg(F.count("*").alias("n_reviews"))
    return counts.select(
        "kind", "id_text", id_hash("id_text").alias("id_hash"), "n_reviews"
    )


def find_hash_collisions(ids: DataFrame) -> DataFrame:
    """Find hashes shared by multiple ids of the same kind in `hash_ids` output, listing the ids in byte order."""
    groups = ids.groupBy("id_hash", "kind").agg(
        F.count("*").alias("n_ids"),
        F.sort_array(F.collect_list("id_text")).alias("ids"),
        F.sum("n_reviews").alias("n_reviews"),
    )
    return groups.filter("n_ids > 1").select(
        "kind", "id_hash", "n_ids", "ids", "n_reviews"
    )


def find_id_variants(reviews: DataFrame) -> DataFrame:
    """Find product ids that differ only in case or surrounding spaces, along with the most frequent variant.

    Variants hash differently, so they split a product's reviews and may each fall below the review threshold.
    """
    counts = (
        reviews.filter(HAS_PRODUCT_ID)
        .groupBy("product_id")
        .agg(F.count("*").alias("n_reviews"))
    )
    ids = materialise(counts.withColumn("plain_id", F.lower(F.trim("product_id"))))
    canonical_id = F.min_by(
        "product_id", F.struct(-F.col("n_reviews"), "product_id")
    ).alias("main_id")
    variant_groups = (
        ids.groupBy("plain_id")
        .agg(canonical_id, F.count("*").alias("n_variants"))
        .filter("n_variants > 1")
    )
    return skew_join(ids, variant_groups, "plain_id").drop("plain_id")


def review_counts(reviews: DataFrame) -> DataFrame:
    """Count usable reviews (including duplicates), distinct (user, score) pairs and distinct users per product id."""
    triples = reviews.filter(IS_USABLE).groupBy(*RATING_FIELDS).count()
    return triples.groupBy("product_id").agg(
        F.sum("count").alias("n_reviews"),
        F.count("*").alias("n_distinct"),
        F.count_distinct("user_id").alias("n_users"),
    )


def estimate_user_counts(reviews: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Count reviews and estimate distinct users with HyperLogLog for each product id, in one shuffle.

    Sketches are sparse while small, so long-tail products cost only a few bytes each. The default
    size has a standard error of 0.8%.
    """
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", sketch_bits)).alias(
        "approx_users"
    )
    return (
        reviews.filter(IS_USABLE)
        .groupBy("product_id")
        .agg(F.count("*").alias("n_reviews"), estimate)
    )


def find_duplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Find (product, user) pairs with multiple usable reviews and flag those with conflicting scores."""
    scores = F.sort_array(F.collect_set("score_text"))
    pairs = reviews.filter(IS_USABLE).groupBy("product_id", "user_id")
    return pairs.agg(
        F.count("*").alias("n_reviews"),
        scores.alias("scores"),
        (F.size(scores) > 1).alias("is_conflict"),
        F.min("record_id").alias("first_record_id"),
        F.max("record_id").alias("last_record_id"),
    ).filter("n_reviews > 1")


def sweep_min_reviews(
    reviews: DataFrame, thresholds: Sequence[int] = CANDIDATE_MINIMUMS
) -> DataFrame:
    """Count the products, users and ratings retained at each candidate `min_reviews` threshold.

    A user is retained whenever their most reviewed product is, so one pass covers all thresholds.
    """
    triples = materialise(extract_distinct_triples(reviews).drop("score_text"))
    products = triples.groupBy("product_hash").agg(F.count("*").alias("n"))
    users = (
        skew_join(triples, products, "product_hash", "left")
        .groupBy("user_hash")
        .agg(F.max("n").alias("n"))
    )
    ids = products.selectExpr("n", "true AS is_product").unionByName(
        users.selectExpr("n", "false AS is_product")
    )

    def count_retained(threshold: int) -> Column:
        return F.expr(
            f"""struct({threshold} AS min_reviews,
                       count_if(is_product AND n >= {threshold}) AS n_products,
                       count_if(NOT is_product AND n >= {threshold}) AS n_users,
                       coalesce(sum(n) FILTER (WHERE is_product AND n >= {threshold}), 0) AS n_ratings)"""
        )

    return ids.agg(F.array(*map(count_retained, thresholds)).alias("sweep")).select(
        F.inline("sweep")
    )
