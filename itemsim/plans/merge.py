"""Jobs that incrementally merge a new dump into the ratings and dictionary tables without rereading earlier dumps.

Each import or merge is a single atomic commit containing the changed rows and its own `quarantine`. Readers see
the previous version of the table until the commit completes.
"""

from pyspark.sql import DataFrame, SparkSession

from itemsim.operators import dictionary
from itemsim.operators.ratings import (
    MIN_REVIEWS,
    TRIPLE_COLUMNS,
    TRIPLE_SCHEMA,
    extract_distinct_triples,
    drop_sparse_products,
    invalid_lines,
    merge_triples,
    parse_stored_triples,
)
from itemsim.operators.reviews import (
    IS_INCOMPLETE,
    MISSING_PRODUCT_ID,
    select_quarantine_rows,
)
from itemsim.scratch import materialise
from itemsim.sources.dumps import read_reviews
from itemsim.sources.folders import publish
from itemsim.sources.text import to_csv_lines, read_lines, read_numbered_lines
from itemsim.sources.versioned import VersionedTable


def ratings_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of all distinct rating triples, including products still below the minimum review count."""
    return VersionedTable(spark, path, TRIPLE_SCHEMA)


def dictionary_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table that maps each known product id to its hash."""
    return VersionedTable(
        spark, path, "product_hash INT, product_id STRING", key=["product_id"]
    )


def export_table(spark: SparkSession, table: str, output: str) -> None:
    """Export the current snapshot of a table maintained by a merge, refresh or stream to `rows` as plain Parquet."""
    publish(spark, output, rows=VersionedTable.open(spark, table).read())


def import_ratings(spark: SparkSession, ratings: str, table: str) -> None:
    """Append the new triples from a ratings file to a ratings table, creating the table if it doesn't exist."""
    target = ratings_table(spark, table)
    version = target.next_version()
    lines = parse_stored_triples(read_lines(spark, ratings))
    new_triples = (
        lines.filter("problem IS NULL")
        .select(*TRIPLE_COLUMNS)
        .distinct()
        .join(target.read(), TRIPLE_COLUMNS, "left_anti")
    )
    target.commit(version, new_triples, quarantine=invalid_lines(lines))


def merge_ratings(
    spark: SparkSession, dump: str, table: str, min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """Append a dump's new triples to a ratings table and return the ratings of products that meet `min_reviews`.

    The `origin` column marks each rating as stored, new or both. Merging the same dump again adds no ratings.
    """
    target = ratings_table(spark, table)
    version = target.next_version()
    reviews = read_reviews(spark, dump)
    merged = materialise(
        merge_triples(target.read(), extract_distinct_triples(reviews))
    )
    target.commit(
        version,
        merged.filter("origin = 'new'").select(*TRIPLE_COLUMNS),
        quarantine=select_quarantine_rows(reviews, IS_INCOMPLETE),
    )
    return drop_sparse_products(merged, min_reviews)


def export_ratings(
    spark: SparkSession, table: str, output: str, min_reviews: int = MIN_REVIEWS
) -> None:
    """Export the triples of products that meet `min_reviews` to the `ratings` text file for training."""
    triples = drop_sparse_products(
        VersionedTable.open(spark, table).read(), min_reviews
    )
    publish(spark, output, ratings=to_csv_lines(triples))


def import_dictionary(spark: SparkSession, dictionary_file: str, table: str) -> None:
    """Upsert the entries of a dictionary file into a dictionary table, creating the table if it doesn't exist."""
    target = dictionary_table(spark, table)
    lines = dictionary.parse_dictionary_lines(
        read_numbered_lines(spark, dictionary_file)
    )
    target.commit(
        target.next_version(),
        dictionary.from_lines(lines).by_id,
        quarantine=invalid_lines(lines),
    )


def merge_dictionary(
    spark: SparkSession, dump: str, table: str, min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """Upsert a dump's product ids into a dictionary table, fixing incorrect hashes; return each entry's `action`."""
    target = dictionary_table(spark, table)
    version = target.next_version()
    reviews = read_reviews(spark, dump)
    merged = materialise(
        dictionary.upsert_entries(
            target.read(), dictionary.build_dictionary_entries(reviews, min_reviews)
        )
    )
    changed_entries = merged.filter("action <> 'kept'").drop("action")
    target.commit(
        version,
        changed_entries,
        quarantine=select_quarantine_rows(reviews, MISSING_PRODUCT_ID),
    )
    return merged


def export_dictionary(spark: SparkSession, table: str, output: str) -> None:
    """Export a dictionary table to the `dictionary` text file for serving, sorted by product id."""
    publish(
        spark,
        output,
        dictionary=to_csv_lines(
            VersionedTable.open(spark, table).read().orderBy("product_id")
        ),
    )
