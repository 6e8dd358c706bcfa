"""Jobs that preprocess review dumps into the ratings and dictionary used for training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from itemsim.operators.dictionary import build_dictionary_entries
from itemsim.operators.ratings import (
    MIN_REVIEWS,
    extract_distinct_triples,
    drop_sparse_products,
    index_ratings,
)
from itemsim.operators.reviews import (
    IS_INCOMPLETE,
    MISSING_PRODUCT_ID,
    select_quarantine_rows,
)
from itemsim.sources.dumps import read_reviews
from itemsim.sources.folders import publishing, read_back, write_parts
from itemsim.sources.text import (
    to_csv_lines,
    read_written_dictionary,
    read_written_ratings,
)


def preprocess_ratings(
    spark: SparkSession,
    dump: str,
    output: str,
    min_reviews: int = MIN_REVIEWS,
    extra_tags: Sequence[str] = (),
) -> DataFrame:
    """Extract distinct rating triples from a dump, dropping anonymous reviews and products below `min_reviews`.

    Writes `ratings` (text lines of product_hash,user_hash,score) and `quarantine` (reviews with a missing field).
    Values of `extra_tags`, such as review/time, follow the score in order and are part of the deduplication key.
    """
    with publishing(spark, output) as staging:
        reviews = read_reviews(spark, dump, split_rows=True, extra_tags=extra_tags)
        write_parts(
            staging,
            ratings=build_rating_lines(reviews, min_reviews),
            quarantine=select_quarantine_rows(reviews, IS_INCOMPLETE),
        )
    return read_written_ratings(spark, f"{output}/ratings")


def build_dictionary(
    spark: SparkSession, dump: str, output: str, min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """Build the dictionary that maps between hashes and product ids from a review dump.

    Writes `dictionary` (text lines of product_hash,product_id) and `quarantine` (reviews without a product id).
    """
    with publishing(spark, output) as staging:
        reviews = read_reviews(spark, dump, split_rows=True)
        lines = build_dictionary_lines(reviews, min_reviews)
        write_parts(
            staging,
            dictionary=lines,
            quarantine=select_quarantine_rows(reviews, MISSING_PRODUCT_ID),
        )
    return read_written_dictionary(spark, f"{output}/dictionary")


def number_ratings(
    spark: SparkSession, dump: str, output: str, min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """Convert a review dump to ratings with dense ids, for large catalogues where 32-bit hash collisions are common.

    Writes the `ratings`, `products` and `users` tables.
    """
    with publishing(spark, output) as staging:
        indexed = index_ratings(read_reviews(spark, dump), min_reviews)
        write_parts(
            staging,
            ratings=indexed.ratings,
            products=indexed.products,
            users=indexed.users,
        )
    return read_back(indexed.ratings, f"{output}/ratings")


def build_rating_lines(reviews: DataFrame, min_reviews: int) -> DataFrame:
    """Build the CSV lines of the ratings file from parsed reviews."""
    return to_csv_lines(
        drop_sparse_products(extract_distinct_triples(reviews), min_reviews)
    )


def build_dictionary_lines(reviews: DataFrame, min_reviews: int) -> DataFrame:
    """Build the CSV lines of the dictionary file, sorted by product id so hash collisions resolve deterministically."""
    return to_csv_lines(
        build_dictionary_entries(reviews, min_reviews).orderBy("product_id")
    )
