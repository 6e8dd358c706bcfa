"""Build ratings, dictionary, model and neighbour lists from a new dump, and publish them as a single release.

Each release stores the state needed to build the next one: all distinct `triples`, the `dictionary`, the `pending_ids`
still below the minimum review count (with their counts), and the `products` vectors.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemsim.functions.hashing import id_hash
from itemsim.functions.text import parse_strict_decimal
from itemsim.operators import als, dictionary, ratings
from itemsim.operators.als import AlsSettings
from itemsim.operators.events import PRODUCT, USER
from itemsim.operators.least_squares import elements, gather_features
from itemsim.operators.ratings import MIN_REVIEWS, TRIPLE_COLUMNS
from itemsim.operators.reviews import (
    IS_INCOMPLETE,
    HAS_PRODUCT_ID,
    RATING_FIELDS,
    select_quarantine_rows,
)
from itemsim.operators.search import Ranking, VectorSearch
from itemsim.operators.serving import answer_queries
from itemsim.scratch import materialise
from itemsim.session import run_concurrently
from itemsim.sources.dumps import read_reviews
from itemsim.sources.releases import ReleaseStore
from itemsim.sources.tables import read_table
from itemsim.sources.text import read_numbered_lines, read_query_items

# Round similarities to six decimals to keep rankings stable across releases, and exclude those that round to 0.
STABLE_RANKING = Ranking(floor=5e-7, decimals=6)


def import_release(
    spark: SparkSession,
    ratings_file: str,
    dictionary_file: str,
    products: str,
    releases: str,
) -> None:
    """Create the initial release from a ratings file, a dictionary file and product vectors.

    Invalid lines from both files are written to the release's `quarantine` table.
    """
    rating_lines = ratings.parse_stored_triples(
        read_numbered_lines(spark, ratings_file)
    )
    dictionary_lines = dictionary.parse_dictionary_lines(
        read_numbered_lines(spark, dictionary_file)
    )
    ReleaseStore(spark, releases).publish(
        None,
        [],
        triples=rating_lines.filter("problem IS NULL")
        .select(*TRIPLE_COLUMNS)
        .distinct(),
        dictionary=dictionary.from_lines(dictionary_lines).by_id,
        pending_ids=dictionary_lines.limit(0).selectExpr(
            "product_id", "0L AS n_reviews"
        ),
        products=read_table(spark, products, "product_factors"),
        quarantine=reduce(
            DataFrame.unionByName,
            map(ratings.invalid_lines, (rating_lines, dictionary_lines)),
        ),
    )


def release_dump(
    spark: SparkSession,
    dump: str,
    queries: str,
    releases: str,
    min_reviews: int = MIN_REVIEWS,
    settings: AlsSettings = AlsSettings(),
    ranking: Ranking = STABLE_RANKING,
) -> DataFrame:
    """Build the next release from the active release and a new dump, activate it and return its `neighbours`.

    Training warm-starts from the active release's vectors. The new release also stores the training `ratings`, the
    `users` vectors, the `skipped` queries, malformed reviews (`quarantine`) and unparseable scores (`bad_scores`).
    This is a no-op if the active release already includes the dump, even under a different name.
    """
    store = ReleaseStore(spark, releases)
    base_release = store.serving()
    reviews = read_reviews(spark, dump)
    fingerprint = _fingerprint(reviews)

    def read_base_table(table: str) -> DataFrame:
        return spark.read.parquet(f"{base_release.folder}/{table}")

    if fingerprint in base_release.dumps:
        return read_base_table("neighbours")
    triples, (entries, pending_ids) = run_concurrently(
        spark,
        lambda: materialise(
            read_base_table("triples")
            .unionByName(ratings.extract_distinct_triples(reviews))
            .distinct()
        ),
        lambda: _merge_dictionary(
            read_base_table("dictionary"),
            read_base_table("pending_ids"),
            reviews,
            min_reviews,
        ),
    )
    training_ratings = materialise(
        ratings.to_numeric_ratings(ratings.drop_sparse_products(triples, min_reviews))
    )
    model = als.fit_from(training_ratings, read_base_table("products"), settings)
    vectors = model.products.select(
        F.col(PRODUCT).alias("id"), F.array(*elements(settings.rank)).alias("features")
    )
    search = VectorSearch(vectors, ranking)
    results = answer_queries(
        read_query_items(spark, queries), dictionary.from_entries(entries), search
    )
    new_release = store.publish(
        base_release,
        [*base_release.dumps, fingerprint],
        triples=triples,
        dictionary=entries,
        pending_ids=pending_ids,
        products=gather_features(model.products, PRODUCT, settings.rank),
        users=gather_features(model.users, USER, settings.rank),
        ratings=training_ratings,
        neighbours=results.neighbours,
        skipped=results.skipped,
        quarantine=select_quarantine_rows(reviews, IS_INCOMPLETE),
        bad_scores=triples.filter(parse_strict_decimal("score_text").isNull()),
    )
    return spark.read.parquet(f"{new_release.folder}/neighbours")


def roll_back(spark: SparkSession, releases: str) -> None:
    """Roll back to the parent of the active release."""
    store = ReleaseStore(spark, releases)
    active_release = store.serving()
    if active_release.parent is None:
        raise ValueError("the first release is in service")
    store.switch(active_release, active_release.parent)


def _fingerprint(reviews: DataFrame) -> str:
    """Return the review count and sum of review hashes as a fingerprint independent of row order and file name."""
    row_hash = F.xxhash64(F.to_json(F.struct(*RATING_FIELDS, "is_anonymous"))).cast(
        "decimal(38, 0)"
    )
    return "{}:{}".format(*reviews.select(F.count("*"), F.sum(row_hash)).first())


def _merge_dictionary(
    existing: DataFrame, pending_ids: DataFrame, reviews: DataFrame, min_reviews: int
) -> tuple[DataFrame, DataFrame]:
    """Upsert ids that reach `min_reviews`; return the updated dictionary and the counts of ids still pending."""
    combined = (
        reviews.filter(HAS_PRODUCT_ID)
        .selectExpr("product_id", "1L AS n_reviews")
        .unionByName(pending_ids)
    )
    counts = materialise(
        combined.groupBy("product_id").agg(F.sum("n_reviews").alias("n_reviews"))
    )
    updates = counts.filter(F.col("n_reviews") >= min_reviews).select(
        "product_id", id_hash("product_id").alias(PRODUCT)
    )
    entries = materialise(dictionary.upsert_entries(existing, updates).drop("action"))
    return entries, counts.filter(F.col("n_reviews") < min_reviews)
