"""Product similarity queries based on factor vectors, and metrics on the resulting neighbour lists."""

from pyspark.sql import DataFrame, SparkSession

from itemsim.operators import neighbour_lists
from itemsim.operators.dictionary import Dictionary
from itemsim.operators.events import (
    PRODUCT,
    USER,
    get_first_reviews,
    get_reviewed_pairs,
)
from itemsim.operators.factors import (
    WIDE_RANK,
    filter_nonzero_vectors,
    filter_valid_vectors,
)
from itemsim.operators.graphs import find_mutual_neighbour_clusters
from itemsim.operators.neighbour_lists import as_neighbour_table, find_packed_neighbours
from itemsim.operators.ordering import consecutive_pairs
from itemsim.operators.overlap import with_shared_users
from itemsim.operators.search import Ranking, VectorSearch, neighbours
from itemsim.operators.serving import serve_with_fallback, resolve_queries
from itemsim.plans import flow, serving
from itemsim.queries.sql_parts import (
    DICTIONARY_CTES,
    EVENTS_CTES,
    similar_products_sql,
    dot_product_sql,
    top_ten_sql,
    valid_vectors_sql,
)
from itemsim.scratch import scratch_path
from itemsim.session import run_concurrently
from itemsim.sources.tables import load_table, table_path, table_paths
from itemsim.sources.text import read_dictionary

_NARROW = valid_vectors_sql("product_factors", 3)
_WIDE = valid_vectors_sql("wide_factors", 16)


def _load_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return filter_valid_vectors(load_table(spark, folder, "product_factors"))


def _load_wide_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return filter_valid_vectors(load_table(spark, folder, "wide_factors"), WIDE_RANK)


def _load_dictionary(spark: SparkSession, folder: str) -> Dictionary:
    return read_dictionary(spark, table_path(folder, "dictionary_lines"))


def dump_to_similar_products(spark: SparkSession, folder: str) -> DataFrame:
    """Run the end-to-end pipeline: preprocess the raw dump, train a model and find similar products per query."""
    dump_path, queries_path = table_paths(folder, "review_records", "query_items")
    return flow.run_flow(spark, dump_path, queries_path, scratch_path(spark, "flow"))


def similar_products_train(spark: SparkSession, folder: str) -> DataFrame:
    """Train a model on the stored ratings and return the top 10 similar products for each query."""
    ratings_path, dictionary_path, queries_path = table_paths(
        folder, "rating_lines", "dictionary_lines", "query_items"
    )
    return serving.train_and_serve(
        spark,
        ratings_path,
        dictionary_path,
        queries_path,
        scratch_path(spark, "similar"),
    )


def similar_products_stored(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 similar products for each query using the stored model."""
    factors_path, dictionary_path, queries_path = table_paths(
        folder, "product_factors", "dictionary_lines", "query_items"
    )
    return serving.serve_queries(
        spark,
        factors_path,
        dictionary_path,
        queries_path,
        scratch_path(spark, "similar"),
    )


SIMILAR_PRODUCTS_STORED_SQL = similar_products_sql("product_factors", 3)


def query_items_resolve(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each queried product as ready, unknown (not in the dictionary) or untrained (no vector)."""
    queries = load_table(spark, folder, "query_items")
    return resolve_queries(
        queries, _load_dictionary(spark, folder), _load_vectors(spark, folder)
    ).drop("features")


QUERY_ITEMS_RESOLVE_SQL = f"""
    WITH {DICTIONARY_CTES}
    SELECT query_no, product_id, product_hash::BIGINT AS product_hash,
           CASE WHEN product_hash IS NULL THEN 'unknown' WHEN id IS NULL THEN 'untrained' ELSE 'ready' END AS status
    FROM query_items LEFT JOIN by_id USING (product_id) LEFT JOIN {_NARROW} ON id = product_hash"""


def similar_products_with_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Serve each query from the stored model, falling back to the most reviewed products if it has no results."""
    queries = load_table(spark, folder, "query_items")
    pairs = get_reviewed_pairs(load_table(spark, folder, "rating_events"))
    return serve_with_fallback(
        queries,
        _load_dictionary(spark, folder),
        VectorSearch(_load_vectors(spark, folder)),
        pairs,
    )


SIMILAR_PRODUCTS_WITH_FALLBACK_SQL = f"""
    WITH {DICTIONARY_CTES}, {EVENTS_CTES},
    asked AS (SELECT query_no, product_hash AS own FROM query_items LEFT JOIN by_id USING (product_id)),
    modelled AS (
        SELECT query_no, rank, neighbour_hash AS product_hash, similarity, 'model' AS source
        FROM asked JOIN {top_ten_sql(_NARROW, 3)} lists ON own = lists.product_hash),
    popular AS (
        SELECT query_no, row_number() OVER (PARTITION BY query_no ORDER BY n DESC, product_hash)::INTEGER AS rank,
               product_hash
        FROM asked JOIN (SELECT product_hash, count(*) AS n FROM pairs GROUP BY 1) ON product_hash IS DISTINCT FROM own
        WHERE query_no NOT IN (SELECT query_no FROM modelled) QUALIFY rank <= 10)
    SELECT * FROM modelled UNION ALL SELECT *, NULL, 'popular' FROM popular"""


def all_product_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 similar products for every product in the catalogue."""
    return serving.list_catalogue(
        spark, table_path(folder, "product_factors"), scratch_path(spark, "neighbours")
    )


ALL_PRODUCT_NEIGHBOURS_SQL = f"SELECT * FROM {top_ten_sql(_NARROW, 3)}"


def distinct_product_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's top 10 neighbours, deduplicated by vector and excluding its own duplicates."""
    return as_neighbour_table(
        neighbour_lists.find_distinct_neighbours(_load_vectors(spark, folder))
    )


DISTINCT_PRODUCT_NEIGHBOURS_SQL = f"""
    WITH editions AS (SELECT *, min(id) OVER (PARTITION BY v) AS original FROM {_NARROW}),
    originals AS (SELECT id, v FROM editions WHERE id = original)
    SELECT id AS product_hash, rank, neighbour_hash, similarity
    FROM editions JOIN {top_ten_sql("originals", 3)} lists ON lists.product_hash = original"""


def cosine_product_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's top 10 neighbours by cosine similarity, so that high-norm vectors don't dominate."""
    vectors = filter_nonzero_vectors(
        load_table(spark, folder, "wide_factors"), WIDE_RANK
    )
    return as_neighbour_table(neighbours(vectors, Ranking(cosine=True)))


COSINE_PRODUCT_NEIGHBOURS_SQL = f"SELECT * FROM {top_ten_sql(_WIDE, 16, cosine=True)}"


def approx_product_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate top 10 neighbours under the wide model, probing only each product's best candidate cells."""
    return as_neighbour_table(
        neighbours(_load_wide_vectors(spark, folder), recall=0.95)
    )


def user_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's top 10 products by predicted rating, excluding those they have already reviewed."""
    user_factors = filter_valid_vectors(
        load_table(spark, folder, "user_factors"), key=USER
    )
    reviewed_pairs = load_table(spark, folder, "rating_events").select(USER, PRODUCT)
    return (
        VectorSearch(_load_vectors(spark, folder))
        .best_items(user_factors, reviewed_pairs)
        .toDF(USER, "rank", PRODUCT, "prediction")
    )


USER_TOP_PRODUCTS_SQL = f"""
    WITH scored AS (
        SELECT u.id AS user_hash, p.id AS product_hash, {dot_product_sql("u.v", "p.v", 3)} AS prediction
        FROM {valid_vectors_sql("user_factors", 3, "user_hash")} u, {_NARROW} p WHERE prediction > 0)
    SELECT user_hash,
           row_number() OVER (PARTITION BY user_hash ORDER BY prediction DESC, product_hash)::INTEGER AS rank,
           product_hash, prediction
    FROM scored ANTI JOIN rating_events USING (user_hash, product_hash) QUALIFY rank <= 10"""


def neighbour_table_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return the wide-model neighbour lists that change when products outside the serving catalogue are upserted."""
    vectors = _load_wide_vectors(spark, folder)
    serving_ids = load_table(spark, folder, "product_factors").selectExpr(
        "product_hash AS id"
    )
    table = serving.neighbour_table(spark, scratch_path(spark, "neighbour-table"))
    serving.upsert_neighbours(vectors.join(serving_ids, "id", "left_semi"), table)
    return serving.upsert_neighbours(vectors, table)


NEIGHBOUR_TABLE_REFRESH_SQL = f"""
    WITH served AS (SELECT * FROM {_WIDE} WHERE id IN (SELECT product_hash FROM product_factors))
    SELECT product_hash, fresh.rank, neighbour_hash, fresh.similarity, published.rank AS previous_rank
    FROM {top_ten_sql(_WIDE, 16)} fresh LEFT JOIN {top_ten_sql("served", 16)} published USING (product_hash, neighbour_hash)
    QUALIFY bool_or(published.rank IS DISTINCT FROM fresh.rank) OVER (PARTITION BY product_hash)"""


def neighbour_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Count how often each product appears as a neighbour, to identify hubs and never-recommended products."""
    vectors = _load_vectors(spark, folder)
    return neighbour_lists.compute_exposure(neighbours(vectors), vectors)


NEIGHBOUR_EXPOSURE_SQL = f"""
    SELECT id AS product_hash, count(rank) AS n_lists, count(*) FILTER (rank = 1) AS n_first, min(rank) AS best_rank,
           count(rank) / count(*) OVER () AS list_share
    FROM {_NARROW} LEFT JOIN {top_ten_sql(_NARROW, 3)} ON neighbour_hash = id GROUP BY id"""


def neighbour_support(spark: SparkSession, folder: str) -> DataFrame:
    """Count the users who reviewed both products of each neighbour pair; 0 means only the model links them."""
    neighbours_df = as_neighbour_table(neighbours(_load_vectors(spark, folder)))
    return with_shared_users(
        neighbours_df, get_reviewed_pairs(load_table(spark, folder, "rating_events"))
    )


NEIGHBOUR_SUPPORT_SQL = f"""
    WITH {EVENTS_CTES},
    shared AS (
        SELECT a.product_hash, b.product_hash AS neighbour_hash, count(*) AS n
        FROM pairs a JOIN pairs b USING (user_hash) GROUP BY 1, 2)
    SELECT lists.*, coalesce(n, 0) AS n_shared
    FROM {top_ten_sql(_NARROW, 3)} lists LEFT JOIN shared USING (product_hash, neighbour_hash)"""


def model_neighbour_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the overlap between each product's neighbours under the serving model and the wide model."""
    return neighbour_lists.compare_models(
        _load_vectors(spark, folder), _load_wide_vectors(spark, folder)
    )


MODEL_NEIGHBOUR_OVERLAP_SQL = f"""
    WITH narrow AS (SELECT * FROM {_NARROW} SEMI JOIN {_WIDE} USING (id)),
    wide AS (SELECT * FROM {_WIDE} SEMI JOIN {_NARROW} USING (id)),
    entries AS (
        SELECT product_hash AS id, neighbour_hash, a.rank AS old_rank, b.rank AS new_rank
        FROM {top_ten_sql("narrow", 3)} a FULL JOIN {top_ten_sql("wide", 16)} b USING (product_hash, neighbour_hash))
    SELECT id AS product_hash, count(old_rank)::INTEGER AS n_old, count(new_rank)::INTEGER AS n_new,
           count(old_rank + new_rank)::INTEGER AS n_shared, n_shared / nullif(count(neighbour_hash), 0) AS overlap,
           count(*) FILTER (old_rank = 1 AND new_rank = 1) > 0 AS same_best
    FROM narrow LEFT JOIN entries USING (id) GROUP BY id"""


def neighbour_hit_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the wide model's hit rate@k: how often a user's next product is a top-k neighbour of the previous one."""
    first_reviews = get_first_reviews(load_table(spark, folder, "rating_events"))
    transitions, packed_neighbours = run_concurrently(
        spark,
        lambda: consecutive_pairs(first_reviews, USER, "rated_at", PRODUCT),
        lambda: find_packed_neighbours(_load_wide_vectors(spark, folder)),
    )
    return neighbour_lists.compute_hit_rates(transitions, packed_neighbours)


NEIGHBOUR_HIT_RATE_SQL = f"""
    WITH {EVENTS_CTES},
    trials AS (
        SELECT product_hash AS source,
               lead(product_hash) OVER (PARTITION BY user_hash ORDER BY min(rated_at), product_hash) AS target
        FROM named WHERE rated_at IS NOT NULL GROUP BY user_hash, product_hash QUALIFY target IS NOT NULL),
    tried AS (
        SELECT source, id, rank FROM trials LEFT JOIN {_WIDE} ON id = source
        LEFT JOIN {top_ten_sql(_WIDE, 16)} ON product_hash = source AND neighbour_hash = target)
    SELECT k::INTEGER AS k, count(source) AS n_trials, count(id) AS n_covered, count(*) FILTER (rank <= k) AS n_hits,
           n_hits / nullif(n_trials, 0) AS hit_rate
    FROM range(1, 11) lengths(k) LEFT JOIN tried ON true GROUP BY k"""


def mutual_neighbour_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster products into the connected components of the mutual cosine neighbour graph."""
    vectors = filter_nonzero_vectors(
        load_table(spark, folder, "wide_factors"), WIDE_RANK
    )
    return find_mutual_neighbour_clusters(
        neighbours(vectors, Ranking(cosine=True)), vectors
    )
