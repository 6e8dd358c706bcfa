"""Queries that build the ratings and the id dictionary from raw dumps and stored files."""

from pyspark.sql import DataFrame, SparkSession

from itemsim.plans import intake, merge, preprocess
from itemsim.queries.sql_parts import (
    DICTIONARY_CTES,
    RATING_LINES_CTES,
    REVIEWS_CTES,
    parse_decimal_sql,
    reviews_sql,
    tag_value_sql,
)
from itemsim.scratch import scratch_path
from itemsim.sources.tables import table_path

_DUMP_REVIEWS = reviews_sql(r"""(
    SELECT unnest(regexp_extract_all(regexp_replace(record_text, '\r\n?', chr(10), 'g'), '[^\n]+(?:\n[^\n]+)*'))
           AS record_text
    FROM review_records)""")


def ratings_preprocess(spark: SparkSession, folder: str) -> DataFrame:
    """Return distinct rating triples with hashed ids, excluding anonymous reviews and products with too few reviews."""
    return preprocess.preprocess_ratings(
        spark, table_path(folder, "review_records"), scratch_path(spark, "ratings")
    )


RATINGS_PREPROCESS_SQL = f"""
    WITH {_DUMP_REVIEWS}
    SELECT * FROM triples QUALIFY count(*) OVER (PARTITION BY product_hash) >= 2"""


def id_dictionary_build(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hash and id of every product with at least two non-anonymous reviews in the dump."""
    return preprocess.build_dictionary(
        spark, table_path(folder, "review_records"), scratch_path(spark, "dictionary")
    )


ID_DICTIONARY_BUILD_SQL = f"WITH {_DUMP_REVIEWS} SELECT * FROM entries"


def collision_free_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return rating triples keyed by dense ids, so that hash collisions can't merge products or users."""
    return preprocess.number_ratings(
        spark, table_path(folder, "review_records"), scratch_path(spark, "numbered")
    )


COLLISION_FREE_RATINGS_SQL = f"""
    WITH {REVIEWS_CTES},
    kept AS (
        SELECT * FROM (SELECT DISTINCT score_text, product_id, user_id FROM usable)
        QUALIFY count(*) OVER (PARTITION BY product_id) >= 2)
    SELECT dense_rank() OVER (ORDER BY product_id) - 1 AS product_no,
           dense_rank() OVER (ORDER BY user_id) - 1 AS user_no, *
    FROM kept"""


def ratings_merge_new_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the new dump into the stored ratings and return each triple with its origin."""
    target_path = scratch_path(spark, "ratings-table")
    merge.import_ratings(spark, table_path(folder, "rating_lines"), target_path)
    return merge.merge_ratings(spark, table_path(folder, "review_records"), target_path)


RATINGS_MERGE_NEW_DUMP_SQL = f"""
    WITH {REVIEWS_CTES}, {RATING_LINES_CTES},
    stored AS (
        SELECT DISTINCT product_hash, user_hash, regexp_extract(line_text, '(?s)^[^,]*,[^,]*,(.*)', 1) AS score_text
        FROM rating_fields WHERE product_hash IS NOT NULL AND user_hash IS NOT NULL AND score_text <> ''),
    merged AS (
        SELECT product_hash, user_hash, score_text, IF(count(*) = 2, 'both', min(side)) AS origin
        FROM (SELECT *, 'stored' AS side FROM stored UNION ALL SELECT *, 'new' FROM triples) GROUP BY 1, 2, 3)
    SELECT * FROM merged QUALIFY count(*) OVER (PARTITION BY product_hash) >= 2"""


def dictionary_merge_new_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the new dump's ids into the stored dictionary and return each entry with its merge action."""
    target_path = scratch_path(spark, "dictionary-table")
    merge.import_dictionary(spark, table_path(folder, "dictionary_lines"), target_path)
    return merge.merge_dictionary(
        spark, table_path(folder, "review_records"), target_path
    )


DICTIONARY_MERGE_NEW_DUMP_SQL = f"""
    WITH {REVIEWS_CTES}, {DICTIONARY_CTES}
    SELECT product_id, coalesce(e.product_hash, s.product_hash) AS product_hash,
           CASE WHEN s.product_hash IS NULL THEN 'inserted' WHEN e.product_hash <> s.product_hash THEN 'updated'
                ELSE 'kept' END AS action
    FROM by_id s FULL JOIN entries e USING (product_id)"""


def review_fields_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each record's tagged fields and review text into a reusable table."""
    reviews = intake.extract_reviews(
        spark, table_path(folder, "review_records"), scratch_path(spark, "reviews")
    )
    return reviews.drop("dump_name")


REVIEW_FIELDS_EXTRACT_SQL = rf"""
    WITH {REVIEWS_CTES}
    SELECT record_id, product_id, {tag_value_sql("product/title")} AS title, user_id, score_text,
           {tag_value_sql("review/time")} AS time_text, {tag_value_sql("review/summary")} AS summary,
           nullif(regexp_extract(record_text, '(?s)(?:^|[\r\n])review/text: (.*)', 1), '') AS review_text, is_anonymous
    FROM reviews"""


def review_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return records that are dropped or would corrupt the model's input files, with the first rejection reason."""
    rejects = intake.screen_reviews(
        spark, table_path(folder, "review_records"), scratch_path(spark, "rejects")
    )
    return rejects.drop("record_text")


REVIEW_REJECTS_SQL = f"""
    WITH {REVIEWS_CTES}
    SELECT record_id, dump_name,
           CASE WHEN record_text IS NULL OR record_text = '' THEN 'empty' WHEN is_anonymous THEN 'anonymous'
                WHEN product_id IS NULL THEN 'no_product' WHEN user_id IS NULL THEN 'no_user'
                WHEN score_text IS NULL THEN 'no_score' WHEN {parse_decimal_sql("score_text")} IS NULL THEN 'bad_score'
                WHEN contains(product_id, ',') THEN 'comma_in_id' END AS reason
    FROM reviews WHERE reason IS NOT NULL"""


def rating_lines_load(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each line of the ratings file into a typed triple, or report its validation error."""
    return intake.load_ratings(
        spark, table_path(folder, "rating_lines"), scratch_path(spark, "typed-ratings")
    )


RATING_LINES_LOAD_SQL = f"""
    WITH {RATING_LINES_CTES},
    judged AS (
        SELECT *, CASE WHEN n_fields < 3 THEN 'too_few_fields' WHEN product_hash IS NULL THEN 'bad_product'
                       WHEN user_hash IS NULL THEN 'bad_user' WHEN rating IS NULL THEN 'bad_rating' END AS problem
        FROM rating_fields)
    SELECT line_no, product_hash, user_hash, rating, problem FROM judged WHERE problem IS NULL
    UNION ALL SELECT line_no, NULL, NULL, NULL, problem FROM judged WHERE problem IS NOT NULL"""


def dictionary_lines_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the valid dictionary lines, flagging the last line per id and per hash as taking precedence."""
    return intake.load_dictionary(
        spark, table_path(folder, "dictionary_lines"), scratch_path(spark, "lookups")
    )


DICTIONARY_LINES_LOAD_SQL = f"""
    WITH {DICTIONARY_CTES}
    SELECT *, line_no = max(line_no) OVER (PARTITION BY product_id) AS wins_for_id,
           line_no = max(line_no) OVER (PARTITION BY product_hash) AS wins_for_hash
    FROM valid_lines"""
