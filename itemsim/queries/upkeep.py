"""Maintenance queries for the stored data and model: new dump releases and user erasure."""

from pyspark.sql import DataFrame, SparkSession

from itemsim.plans import erasure, release
from itemsim.queries.preprocessing import (
    DICTIONARY_MERGE_NEW_DUMP_SQL,
    RATINGS_MERGE_NEW_DUMP_SQL,
)
from itemsim.queries.sql_parts import (
    RATING_LINES_CTES,
    parse_decimal_sql,
    ridge_regression_sql,
    valid_vectors_sql,
)
from itemsim.scratch import scratch_path
from itemsim.sources.models import read_factors
from itemsim.sources.tables import load_table, table_paths


def release_new_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Merge a new dump into the stored ratings, dictionary and model, and return the new release's query results."""
    releases_path = scratch_path(spark, "releases")
    release.import_release(
        spark,
        *table_paths(folder, "rating_lines", "dictionary_lines", "product_factors"),
        releases_path,
    )
    neighbours_df = release.release_dump(
        spark, *table_paths(folder, "review_records", "query_items"), releases_path
    )
    return neighbours_df.selectExpr(
        "query_no",
        "rank",
        "INT(product_hash)",
        "product_id AS neighbour_id",
        "similarity",
    )


RELEASE_NEW_DUMP_SQL = f"""
    WITH ratings AS (
        SELECT product_hash, user_hash, {parse_decimal_sql("score_text")} AS rating
        FROM ({RATINGS_MERGE_NEW_DUMP_SQL}) WHERE rating IS NOT NULL),
    names AS ({DICTIONARY_MERGE_NEW_DUMP_SQL}),
    started AS (
        SELECT ratings.*, coalesce(stored.v, [1, 1, 1]) AS v
        FROM ratings LEFT JOIN {valid_vectors_sql("product_factors", 3)} stored ON id = product_hash),
    by_users AS (
        SELECT ratings.*, [f1, f2, f3] AS v FROM ratings JOIN {ridge_regression_sql("started", "user_hash")} USING (user_hash)),
    products AS {ridge_regression_sql("by_users", "product_hash")},
    scored AS (
        SELECT query_no, b.product_hash, a.f1 * b.f1 + a.f2 * b.f2 + a.f3 * b.f3 AS similarity
        FROM query_items JOIN names USING (product_id) JOIN products a USING (product_hash)
        JOIN products b ON b.product_hash <> a.product_hash)
    SELECT query_no, row_number() OVER list::INTEGER AS rank, product_hash, neighbour_id, similarity
    FROM scored
    LEFT JOIN (SELECT product_hash, max(product_id) AS neighbour_id FROM names GROUP BY 1) USING (product_hash)
    WHERE round(similarity, 6) > 0
    WINDOW list AS (PARTITION BY query_no ORDER BY round(similarity, 6) DESC, product_hash) QUALIFY rank <= 10"""


def user_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """Erase the users who submitted a null rating and report the effect on each stored product."""
    erasure_requests = load_table(spark, folder, "rating_events").filter(
        "rating IS NULL"
    )
    model = read_factors(spark, *table_paths(folder, "product_factors", "user_factors"))
    ratings_path, dictionary_path = table_paths(
        folder, "rating_lines", "dictionary_lines"
    )
    return erasure.erase_users(
        erasure_requests,
        ratings_path,
        dictionary_path,
        model,
        scratch_path(spark, "erasure"),
    )


USER_ERASURE_SQL = f"""
    WITH {RATING_LINES_CTES},
    lines AS (
        SELECT *, EXISTS (FROM rating_events e WHERE e.rating IS NULL AND e.user_hash = f.user_hash) AS erased
        FROM rating_fields f WHERE product_hash IS NOT NULL AND user_hash IS NOT NULL AND rating IS NOT NULL),
    kept AS (FROM lines JOIN {valid_vectors_sql("user_factors", 3, "user_hash")} ON id = user_hash WHERE NOT erased),
    counts AS (
        SELECT product_hash, count(*) FILTER (erased) AS n_erased, count(*) FILTER (NOT erased) AS n_left,
               count(DISTINCT (user_hash, split_part(line_text, ',', 3))) FILTER (NOT erased) AS n_distinct
        FROM lines GROUP BY 1),
    judged AS (
        SELECT product_hash, n_erased, n_left,
               CASE WHEN n_erased = 0 THEN 'untouched' WHEN n_distinct < 2 THEN 'dropped'
                    WHEN f1 IS NULL THEN 'untrained' ELSE 'refitted' END AS action,
               CASE action WHEN 'untouched' THEN v WHEN 'refitted' THEN [f1, f2, f3] END AS chosen
        FROM counts LEFT JOIN {ridge_regression_sql("kept", "product_hash")} USING (product_hash)
        LEFT JOIN {valid_vectors_sql("product_factors", 3)} ON id = product_hash)
    SELECT * EXCLUDE (chosen), chosen[1] AS f1, chosen[2] AS f2, chosen[3] AS f3 FROM judged"""
