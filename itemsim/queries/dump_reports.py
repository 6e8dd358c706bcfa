"""Data quality reports on the raw dumps and the effects of preprocessing."""

from pyspark.sql import DataFrame, SparkSession

from itemsim.operators import dump_reports
from itemsim.operators.reviews import parse_reviews
from itemsim.queries.sql_parts import REVIEWS_CTES
from itemsim.sources.tables import load_table


def _load_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return parse_reviews(load_table(spark, folder, "review_records"))


def dump_intake_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count, per dump, the records dropped by each preprocessing rule and those retained as ratings."""
    return dump_reports.intake_report(_load_reviews(spark, folder))


DUMP_INTAKE_REPORT_SQL = f"""
    WITH {REVIEWS_CTES},
    fates AS (
        SELECT record_id,
               CASE WHEN record_id > min(record_id) OVER (PARTITION BY product_hash, user_hash, score_text)
                    THEN 'repeated'
                    WHEN n = 1 THEN 'sparse' ELSE 'kept' END AS fate
        FROM usable JOIN (SELECT product_hash, count(*) AS n FROM triples GROUP BY 1) USING (product_hash))
    SELECT dump_name, count(*) AS n_records, count(*) FILTER (is_anonymous) AS n_anonymous,
           count(*) FILTER (NOT is_anonymous AND fate IS NULL) AS n_malformed,
           count(*) FILTER (fate = 'repeated') AS n_repeated, count(*) FILTER (fate = 'sparse') AS n_sparse,
           count(*) FILTER (fate = 'kept') AS n_kept
    FROM reviews LEFT JOIN fates USING (record_id) GROUP BY 1"""


def ratings_dictionary_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the ratings with the dictionary, flagging products that would appear in only one of them."""
    return dump_reports.reconcile(_load_reviews(spark, folder))


RATINGS_DICTIONARY_RECONCILE_SQL = f"""
    WITH {REVIEWS_CTES}
    SELECT product_hash, product_id, coalesce(ids, 0) AS n_ids, coalesce(n, 0) AS n_ratings,
           CASE WHEN ids IS NULL THEN 'ratings_only' WHEN n IS NULL THEN 'dictionary_only' ELSE 'both' END AS status
    FROM (SELECT product_hash, max(product_id) AS product_id, count(*) AS ids FROM entries GROUP BY 1)
    FULL JOIN (SELECT product_hash, count(*) AS n FROM triples GROUP BY 1 HAVING n >= 2) USING (product_hash)"""


def id_hashes(spark: SparkSession, folder: str) -> DataFrame:
    """Return every product id and user id with its hash, for reverse lookups."""
    return dump_reports.hash_ids(_load_reviews(spark, folder))


ID_HASHES_SQL = f"""
    WITH {REVIEWS_CTES}
    SELECT 'product' AS kind, product_id AS id_text, product_hash AS id_hash, count(*) AS n_reviews
    FROM usable GROUP BY 2, 3
    UNION ALL SELECT 'user', user_id, user_hash, count(*) FROM usable GROUP BY 2, 3"""


def hash_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find hash collisions that silently merge distinct products or distinct users in the ratings."""
    return dump_reports.find_hash_collisions(id_hashes(spark, folder))


HASH_COLLISIONS_SQL = f"""
    SELECT kind, id_hash, count(*) AS n_ids, list(id_text ORDER BY id_text) AS ids, sum(n_reviews)::BIGINT AS n_reviews
    FROM ({ID_HASHES_SQL}) GROUP BY 1, 2 HAVING n_ids >= 2"""


def product_id_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find product ids that differ only in case or padding, which splits one product's reviews across ids."""
    return dump_reports.find_id_variants(_load_reviews(spark, folder))


PRODUCT_ID_VARIANTS_SQL = f"""
    WITH {REVIEWS_CTES},
    ids AS (
        SELECT product_id, count(*) AS n_reviews FROM reviews
        WHERE NOT is_anonymous AND product_id IS NOT NULL GROUP BY 1)
    SELECT *, first(product_id) OVER (w ORDER BY n_reviews DESC, product_id) AS main_id, count(*) OVER w AS n_variants
    FROM ids WINDOW w AS (PARTITION BY lower(trim(product_id, ' '))) QUALIFY n_variants > 1"""


def product_review_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count total reviews, distinct reviews and distinct users per product."""
    return dump_reports.review_counts(_load_reviews(spark, folder))


PRODUCT_REVIEW_COUNTS_SQL = f"""
    WITH {REVIEWS_CTES}
    SELECT product_id, count(*) AS n_reviews, count(DISTINCT (user_id, score_text)) AS n_distinct,
           count(DISTINCT user_id) AS n_users
    FROM usable GROUP BY 1"""


def approx_distinct_reviewers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct user count per product, to size a run before deduplicating the dump."""
    return dump_reports.estimate_user_counts(_load_reviews(spark, folder))


def repeated_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Find (product, user) pairs with multiple reviews and flag conflicting scores."""
    return dump_reports.find_duplicate_reviews(_load_reviews(spark, folder))


REPEATED_REVIEWS_SQL = f"""
    WITH {REVIEWS_CTES}
    SELECT product_id, user_id, count(*) AS n_reviews, list_sort(list(DISTINCT score_text)) AS scores,
           count(DISTINCT score_text) > 1 AS is_conflict,
           min(record_id) AS first_record_id, max(record_id) AS last_record_id
    FROM usable GROUP BY 1, 2 HAVING n_reviews >= 2"""


def min_reviews_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Count the products, users and ratings retained at each candidate `min_reviews` threshold."""
    return dump_reports.sweep_min_reviews(_load_reviews(spark, folder))


MIN_REVIEWS_SWEEP_SQL = f"""
    WITH {REVIEWS_CTES}
    SELECT min_reviews, count(DISTINCT product_hash) AS n_products, count(DISTINCT user_hash) AS n_users,
           count(score_text) AS n_ratings
    FROM (SELECT unnest([1, 2, 3, 5, 10, 20, 50, 100]) AS min_reviews)
    LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY product_hash) AS n FROM triples) ON n >= min_reviews
    GROUP BY 1"""
