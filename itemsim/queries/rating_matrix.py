"""Queries that profile the rating matrix and compute product similarity directly from it."""

from pyspark.sql import DataFrame, SparkSession

from itemsim.operators import graphs, overlap, rating_reports
from itemsim.operators.events import (
    get_latest_ratings,
    deduplicate_ratings,
    get_reviewed_pairs,
)
from itemsim.operators.ratings import parse_rating_lines, select_valid_ratings
from itemsim.queries.sql_parts import DICTIONARY_CTES, EVENTS_CTES, RATING_LINES_CTES
from itemsim.sources.tables import load_table, table_path
from itemsim.sources.text import read_dictionary

_JACCARD = """
    sized AS (SELECT *, count(*) OVER (PARTITION BY product_hash) AS n FROM pairs),
    jaccard AS (
        SELECT a.product_hash, b.product_hash AS neighbour_hash, count(*) AS n_shared,
               count(*) / (a.n + b.n - count(*)) AS similarity
        FROM sized a JOIN sized b ON a.user_hash = b.user_hash AND a.product_hash <> b.product_hash
        WHERE a.n >= 2 AND b.n >= 2 GROUP BY 1, 2, a.n, b.n)"""


def rated_products_named(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the stored ratings per product and look up its original id (null if missing from the dictionary)."""
    ratings = select_valid_ratings(
        parse_rating_lines(load_table(spark, folder, "rating_lines"))
    )
    id_dictionary = read_dictionary(spark, table_path(folder, "dictionary_lines"))
    return rating_reports.summarise_product_ratings(ratings, id_dictionary.by_hash)


RATED_PRODUCTS_NAMED_SQL = f"""
    WITH {RATING_LINES_CTES}, {DICTIONARY_CTES}
    SELECT product_hash, product_id, count(*) AS n_ratings, count(DISTINCT user_hash) AS n_users,
           avg(rating) AS mean_rating
    FROM rating_fields LEFT JOIN by_hash USING (product_hash)
    WHERE product_hash IS NOT NULL AND user_hash IS NOT NULL AND rating IS NOT NULL GROUP BY 1, 2"""


def rating_matrix_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Build a histogram of reviews per product and per user, to show sparsity and skew in the training data."""
    return rating_reports.degree_histogram(
        get_reviewed_pairs(load_table(spark, folder, "rating_events"))
    )


RATING_MATRIX_PROFILE_SQL = f"""
    WITH {EVENTS_CTES},
    degrees AS (
        SELECT 'product' AS side, count(*) AS degree FROM pairs GROUP BY product_hash
        UNION ALL SELECT 'user', count(*) FROM pairs GROUP BY user_hash)
    SELECT side, pow(2, floor(log2(degree + 0.5)))::BIGINT AS bucket, count(*) AS n_ids, sum(degree)::BIGINT AS n_pairs,
           max(degree) AS max_degree, sum(degree) / (SELECT count(*) FROM pairs) AS pair_share
    FROM degrees GROUP BY 1, 2"""


def approx_activity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of reviews per product and per user, to help choose review thresholds and model size."""
    return rating_reports.degree_quantiles(
        get_reviewed_pairs(load_table(spark, folder, "rating_events"))
    )


def approx_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Find the products and users that account for a large share of all ratings."""
    return rating_reports.find_heavy_hitters(load_table(spark, folder, "rating_events"))


APPROX_HEAVY_HITTERS_SQL = """
    WITH ids AS (
        SELECT 'product' AS side, product_hash AS id_hash FROM rating_events
        UNION ALL SELECT 'user', user_hash FROM rating_events)
    SELECT side, id_hash, count(*) AS approx_rows, sum(count(*)) OVER (PARTITION BY side)::BIGINT AS total_rows
    FROM ids WHERE id_hash IS NOT NULL GROUP BY 1, 2 QUALIFY approx_rows >= 0.002 * total_rows"""


def duplicate_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Find product listings with identical ratings; they get identical vectors and dominate neighbour lists."""
    return rating_reports.find_duplicate_products(
        load_table(spark, folder, "rating_events")
    )


DUPLICATE_LISTINGS_SQL = f"""
    WITH {EVENTS_CTES},
    profiles AS (
        SELECT product_hash, list_sort(list(DISTINCT (user_hash, rating))) AS profile FROM observations GROUP BY 1)
    SELECT product_hash, min(product_hash) OVER w AS group_hash, count(*) OVER w AS group_size,
           len(profile) AS n_ratings
    FROM profiles WHERE len(profile) >= 2 WINDOW w AS (PARTITION BY profile) QUALIFY group_size >= 2"""


def co_review_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's top 10 neighbours by Jaccard similarity of their user sets, without a model."""
    return overlap.co_review_neighbours(
        get_reviewed_pairs(load_table(spark, folder, "rating_events"))
    )


CO_REVIEW_NEIGHBOURS_SQL = f"""
    WITH {EVENTS_CTES}, {_JACCARD}
    SELECT product_hash,
           row_number() OVER (PARTITION BY product_hash ORDER BY similarity DESC, neighbour_hash)::INTEGER AS rank,
           neighbour_hash, n_shared, similarity
    FROM jaccard WHERE n_shared >= 2 QUALIFY rank <= 10"""


def approx_co_review_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find product pairs with a Jaccard similarity of at least 0.5, without counting every co-reviewed pair."""
    return overlap.strong_pairs(
        get_reviewed_pairs(load_table(spark, folder, "rating_events"))
    )


APPROX_CO_REVIEW_PAIRS_SQL = f"""
    WITH {EVENTS_CTES}, {_JACCARD}
    SELECT product_hash, neighbour_hash AS other_hash, n_shared, similarity
    FROM jaccard WHERE product_hash < neighbour_hash AND similarity >= 0.5"""


def rating_cosine_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's top 10 neighbours by adjusted cosine similarity, as a baseline for the factor model."""
    return overlap.rating_cosine_neighbours(
        get_latest_ratings(load_table(spark, folder, "rating_events"))
    )


RATING_COSINE_NEIGHBOURS_SQL = f"""
    WITH {EVENTS_CTES},
    centred AS (SELECT product_hash, user_hash, rating - avg(rating) OVER (PARTITION BY user_hash) AS x FROM latest),
    sized AS (
        SELECT *, sqrt(sum(x * x) OVER (PARTITION BY product_hash)) AS norm FROM centred QUALIFY norm >= 0.000001),
    cosines AS (
        SELECT a.product_hash, b.product_hash AS neighbour_hash, count(*) AS n_shared,
               sum(a.x * b.x) / (min(a.norm) * min(b.norm)) AS similarity
        FROM sized a JOIN sized b ON a.user_hash = b.user_hash AND a.product_hash <> b.product_hash GROUP BY 1, 2)
    SELECT product_hash, row_number() OVER list::INTEGER AS rank, neighbour_hash, n_shared, similarity
    FROM cosines WHERE n_shared >= 2 AND round(similarity, 9) > 0
    WINDOW list AS (PARTITION BY product_hash ORDER BY round(similarity, 9) DESC, neighbour_hash) QUALIFY rank <= 10"""


def rating_core_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Filter ratings to the 2-core for training: at least two users per product and two products per user."""
    return graphs.find_k_core(
        deduplicate_ratings(load_table(spark, folder, "rating_events"))
    )


def rating_graph_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of the product-user graph; similarities across components are meaningless."""
    return graphs.find_rating_components(
        get_reviewed_pairs(load_table(spark, folder, "rating_events"))
    )
