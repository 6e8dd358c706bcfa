"""Serve product queries: resolve ids to vectors, find their nearest neighbours and map those back to ids."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemsim.operators.dictionary import Dictionary
from itemsim.operators.events import PRODUCT
from itemsim.operators.groups import skew_join
from itemsim.operators.search import VectorSearch
from itemsim.scratch import materialise

NEIGHBOUR_SCHEMA = "query_no BIGINT, query_product_id STRING, rank INT, product_hash BIGINT, product_id STRING, similarity DOUBLE"
SKIPPED_SCHEMA = (
    "query_no BIGINT, product_id STRING, product_hash BIGINT, status STRING"
)

_PLAIN_COLUMNS = [
    "query_no",
    "query_product_id",
    "rank",
    "product_hash",
    "product_id",
    "similarity",
]
_EXPLAINED_COLUMNS = [
    "query_no",
    "query_product_id",
    "INT(query_hash) AS query_hash",
    "rank",
    "INT(product_hash) AS product_hash",
    "product_id",
    "similarity",
    "query_features",
    "features",
]


class QueryResults(NamedTuple):
    """The neighbours of the served queries, and the queries skipped as unknown or untrained."""

    neighbours: DataFrame
    skipped: DataFrame


def resolve_queries(
    queries: DataFrame, dictionary: Dictionary, vectors: DataFrame
) -> DataFrame:
    """Add `product_hash`, `features` and `status` (unknown, untrained or ready) to each (query_no, product_id)."""
    hashed = skew_join(queries, dictionary.by_id, "product_id", "left")
    status = (
        F.when(F.isnull(PRODUCT), "unknown")
        .when(F.isnull("features"), "untrained")
        .otherwise("ready")
    )
    return skew_join(hashed, vectors.toDF(PRODUCT, "features"), PRODUCT, "left").select(
        "query_no",
        "product_id",
        F.col(PRODUCT).cast("bigint"),
        status.alias("status"),
        "features",
    )


def answer_queries(
    queries: DataFrame,
    dictionary: Dictionary,
    search: VectorSearch,
    explain: bool = False,
) -> QueryResults:
    """Return each query's most similar products with their ids. Duplicate query products are searched only once.

    With `explain`, each row includes the 32-bit hashes and vectors of both the query and the match.
    """
    resolved = materialise(resolve_queries(queries, dictionary, search.catalogue))
    ready_queries = resolved.filter("status = 'ready'").selectExpr(
        "query_no",
        "product_id AS query_product_id",
        "product_hash AS query_hash",
        "features AS query_features",
    )
    product_lookup = dictionary.by_hash
    if explain:
        product_lookup = search.catalogue.toDF(PRODUCT, "features").join(
            product_lookup, PRODUCT, "left"
        )
    matches = skew_join(
        _search_neighbours(resolved, search), product_lookup, PRODUCT, "left"
    )
    return QueryResults(
        skew_join(ready_queries, matches, "query_hash").selectExpr(
            *(_EXPLAINED_COLUMNS if explain else _PLAIN_COLUMNS)
        ),
        resolved.filter("status <> 'ready'").drop("features"),
    )


def serve_with_fallback(
    queries: DataFrame, dictionary: Dictionary, search: VectorSearch, pairs: DataFrame
) -> DataFrame:
    """Return the model's neighbours for each query, falling back to the products with the most users in `pairs`."""
    k = search.ranking.k
    resolved = materialise(resolve_queries(queries, dictionary, search.catalogue))
    most_reviewed = (
        pairs.groupBy(PRODUCT).count().orderBy(F.desc("count"), PRODUCT).limit(k + 1)
    )
    popular = F.lit([row[PRODUCT] for row in most_reviewed.collect()]).cast(
        "array<bigint>"
    )
    entries_sql = f"""
        IF(rank IS NOT NULL,
           array(struct(rank, product_hash, similarity, 'model' AS source)),
           transform(slice(filter(popular, other -> NOT other <=> query_hash), 1, {k}),
                     (other, i) -> struct(i + 1 AS rank, other AS product_hash, similarity, 'popular' AS source)))"""
    query_hashes = resolved.selectExpr("query_no", "product_hash AS query_hash")
    matches = skew_join(
        query_hashes, _search_neighbours(resolved, search), "query_hash", "left"
    )
    return matches.withColumn("popular", popular).selectExpr(
        "query_no", f"inline({entries_sql})"
    )


def _search_neighbours(resolved: DataFrame, search: VectorSearch) -> DataFrame:
    vectors = (
        resolved.filter("status = 'ready'")
        .selectExpr("product_hash AS id", "features")
        .distinct()
    )
    return search.neighbours(vectors).toDF("query_hash", "rank", PRODUCT, "similarity")
