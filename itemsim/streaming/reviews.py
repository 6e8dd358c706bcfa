"""Streaming jobs over incoming review records: ratings, the id dictionary and ingestion metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemsim.functions.hashing import id_hash
from itemsim.functions.text import split_paragraphs
from itemsim.functions.times import utc_hour
from itemsim.operators.ratings import (
    MIN_REVIEWS,
    TRIPLE_COLUMNS,
    TRIPLE_SCHEMA,
    with_hashes,
)
from itemsim.operators.reviews import (
    IS_INCOMPLETE,
    HAS_PRODUCT_ID,
    IS_USABLE,
    parse_reviews,
    select_quarantine_rows,
)
from itemsim.scratch import materialise
from itemsim.sources.tables import STREAM_OPTIONS, stream_table
from itemsim.sources.text import to_csv_lines
from itemsim.sources.versioned import VersionedTable
from itemsim.streaming.runner import (
    start_merge_stream,
    reading_small_files,
    await_streams,
    start_write_stream,
)
from itemsim.streaming.tallies import (
    select_qualified_keys,
    select_qualified_entries,
    collect_smallest,
    with_running_counts,
)

DICTIONARY_SCHEMA = (
    "product_id STRING, product_hash INT, n_reviews BIGINT, qualified_at TIMESTAMP"
)
INTAKE_SCHEMA = "hour_start TIMESTAMP, n_records BIGINT, n_anonymous BIGINT, n_malformed BIGINT, n_usable BIGINT"


def stream_ratings(
    spark: SparkSession,
    records: str,
    output: str,
    min_reviews: int = MIN_REVIEWS,
    interval: str | None = None,
) -> DataFrame:
    """Append each distinct rating triple exactly once, as soon as its product reaches `min_reviews`.

    Stateful deduplication is keyed on the whole triple, which spreads a popular product across all partitions. The
    output is a ratings table whose commits also contain each batch's `quarantine` side output.
    """
    table = VersionedTable(spark, output, TRIPLE_SCHEMA)

    def append_ratings(version: int, batch_df: DataFrame) -> None:
        triples_df = select_qualified_entries(batch_df, min_reviews).select("entry.*")
        table.commit(
            version,
            triples_df,
            quarantine=select_quarantine_rows(batch_df, "key IS NULL"),
        )

    await_streams(
        start_merge_stream(
            _triples_with_counts(_read_review_stream(spark, records), min_reviews),
            table,
            append_ratings,
            interval,
        )
    )
    return table.read()


def stream_dictionary(
    spark: SparkSession,
    records: str,
    output: str,
    min_reviews: int = MIN_REVIEWS,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the id dictionary, with each id's review count and the arrival time at which it reached `min_reviews`.

    The state holds the earliest `min_reviews` timestamps per id, so a late record can move `qualified_at` earlier.
    """
    table = VersionedTable(spark, output, DICTIONARY_SCHEMA, key=["product_id"])
    qualified_at = F.get(collect_smallest("received_at", min_reviews), min_reviews - 1)
    by_product = (
        _read_review_stream(spark, records).filter(HAS_PRODUCT_ID).groupBy("product_id")
    )
    counts_df = by_product.agg(
        F.count("*").alias("n_reviews"), qualified_at.alias("qualified_at")
    )
    entries_df = counts_df.filter(F.col("n_reviews") >= min_reviews).withColumn(
        "product_hash", id_hash("product_id")
    )
    await_streams(start_write_stream(entries_df, table, interval))
    return table.read()


def stream_dumps(
    spark: SparkSession,
    folder: str,
    output: str,
    min_reviews: int = MIN_REVIEWS,
    interval: str | None = None,
) -> None:
    """Watch a directory for new text dumps and incrementally update the ratings and dictionary files for training.

    Each line is appended to the `ratings` or `dictionary` table exactly once, when its product reaches `min_reviews`.
    Training reads them as the text files `commit-*/lines`. Ratings commits also contain a `quarantine` side output,
    where a review's id is its position in its file. Each file is read as a single row, so it must be complete when it
    appears and must fit in memory.
    """
    ratings_table = VersionedTable(spark, f"{output}/ratings", TRIPLE_SCHEMA)
    dictionary_table = VersionedTable(
        spark, f"{output}/dictionary", "product_hash INT, product_id STRING"
    )

    def append_ratings(version: int, batch_df: DataFrame) -> None:
        triples_df = materialise(
            select_qualified_entries(batch_df, min_reviews).select("entry.*")
        )
        ratings_table.commit(
            version,
            triples_df,
            lines=to_csv_lines(triples_df),
            quarantine=select_quarantine_rows(batch_df, "key IS NULL"),
        )

    def append_ids(version: int, batch_df: DataFrame) -> None:
        new_ids_df = select_qualified_keys(batch_df, min_reviews).filter("is_new")
        entries_df = materialise(
            new_ids_df.select(
                id_hash("key").alias("product_hash"), F.col("key").alias("product_id")
            )
        )
        dictionary_table.commit(version, entries_df, lines=to_csv_lines(entries_df))

    files_df = spark.readStream.options(**STREAM_OPTIONS).text(folder, wholetext=True)
    paragraphs_df = files_df.select(
        F.col("_metadata.file_path").alias("dump_name"),
        F.posexplode(split_paragraphs("value")),
    )
    reviews_df = parse_reviews(
        paragraphs_df.selectExpr(
            "pos + 1L AS record_id", "dump_name", "col AS record_text"
        )
    )
    product_ids_df = reviews_df.filter(HAS_PRODUCT_ID).selectExpr(
        "product_id AS key", "true AS entry"
    )
    with reading_small_files(spark):
        await_streams(
            start_merge_stream(
                _triples_with_counts(reviews_df, min_reviews),
                ratings_table,
                append_ratings,
                interval,
            ),
            start_merge_stream(
                with_running_counts(product_ids_df, min_reviews),
                dictionary_table,
                append_ids,
                interval,
            ),
        )


def stream_intake_counts(
    spark: SparkSession, records: str, output: str, interval: str | None = None
) -> DataFrame:
    """Maintain counts of anonymous, malformed and usable records per UTC arrival hour, to detect spikes."""
    table = VersionedTable(spark, output, INTAKE_SCHEMA, key=["hour_start"])
    by_hour = _read_review_stream(spark, records).groupBy(
        utc_hour("received_at").alias("hour_start")
    )
    counts_df = by_hour.agg(
        F.count("*").alias("n_records"),
        F.count_if("is_anonymous").alias("n_anonymous"),
        F.count_if(F.expr(IS_INCOMPLETE)).alias("n_malformed"),
        F.count_if(F.expr(IS_USABLE)).alias("n_usable"),
    )
    await_streams(start_write_stream(counts_df, table, interval))
    return table.read()


def _triples_with_counts(reviews_df: DataFrame, min_reviews: int) -> DataFrame:
    """Deduplicate triples, key them by product and add running counts. Malformed records get a null key."""
    non_anonymous_df = with_hashes(reviews_df.filter("NOT is_anonymous"))
    # Include each malformed record's id in the deduplication key, so that all of them reach the quarantine.
    keyed_df = non_anonymous_df.withColumn(
        "malformed_id",
        F.when(F.expr(IS_INCOMPLETE), F.struct("dump_name", "record_id")),
    )
    entries_df = keyed_df.dropDuplicates([*TRIPLE_COLUMNS, "malformed_id"]).select(
        F.when(F.expr(IS_USABLE), F.col("product_hash")).alias("key"),
        F.struct(*TRIPLE_COLUMNS).alias("entry"),
        "record_id",
        "dump_name",
        "reason",
        "record_text",
    )
    return with_running_counts(entries_df, min_reviews)


def _read_review_stream(spark: SparkSession, records: str) -> DataFrame:
    return parse_reviews(stream_table(spark, records, "review_records"))
