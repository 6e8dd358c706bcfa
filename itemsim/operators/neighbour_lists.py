"""Maintain and evaluate neighbour lists, given as matches (query, rank, item, similarity) or packed per product."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemsim.operators.events import PRODUCT
from itemsim.operators.groups import skew_join
from itemsim.operators.search import (
    Ranking,
    VectorSearch,
    best_matches,
    neighbours,
    query_tasks,
)
from itemsim.scratch import materialise
from itemsim.session import run_concurrently

PACKED_SCHEMA = (
    "product_hash BIGINT, neighbours ARRAY<BIGINT>, similarities ARRAY<DOUBLE>"
)


def as_neighbour_table(matches: DataFrame) -> DataFrame:
    """Rename the columns of product-to-product matches to the neighbour table schema."""
    return matches.toDF(PRODUCT, "rank", "neighbour_hash", "similarity")


def pack_neighbours(matches: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per id in `products`, with arrays of up to k `neighbours` and `similarities` in rank order."""
    entries = matches.selectExpr("query AS product_hash", "rank", "item", "similarity")
    all_products = products.selectExpr("BIGINT(id) AS product_hash")
    # Arrays collected in one aggregation are aligned. Separate arrays are compact and let Spark prune unused similarities.
    columns = [
        F.collect_list(column).alias(column)
        for column in ("rank", "item", "similarity")
    ]
    lists = (
        entries.unionByName(all_products, allowMissingColumns=True)
        .groupBy(PRODUCT)
        .agg(*columns)
    )
    return lists.selectExpr(
        PRODUCT,
        "sort_array(arrays_zip(rank, item)).item AS neighbours",
        "sort_array(arrays_zip(rank, item, similarity)).similarity AS similarities",
    )


def unpack_neighbours(lists: DataFrame) -> DataFrame:
    """Explode packed lists into (product_hash, rank, neighbour_hash, similarity), followed by any extra columns."""
    extra_cols = lists.drop(PRODUCT, "neighbours", "similarities").columns
    return lists.selectExpr(
        "*", "posexplode(neighbours) AS (place, neighbour_hash)"
    ).selectExpr(
        PRODUCT,
        "place + 1 AS rank",
        "neighbour_hash",
        "similarities[place] AS similarity",
        *extra_cols,
    )


def find_packed_neighbours(
    vectors: DataFrame, ranking: Ranking = Ranking()
) -> DataFrame:
    """Return each vector's nearest neighbours as a packed list, which is empty if it has none."""
    return pack_neighbours(neighbours(vectors, ranking), vectors)


def find_distinct_neighbours(
    vectors: DataFrame, ranking: Ranking = Ranking()
) -> DataFrame:
    """Return matches for every vector, deduplicating identical vectors into one product with their smallest id."""
    distinct_vectors = materialise(
        vectors.groupBy("features").agg(F.min("id").alias("id"))
    )
    id_mapping = skew_join(
        vectors, distinct_vectors.toDF("features", "query"), "features", "left"
    )
    # Force a sort-merge join: Spark underestimates the size of the matches tenfold and might broadcast them.
    matches = skew_join(
        id_mapping, neighbours(distinct_vectors, ranking).hint("merge"), "query"
    )
    return matches.selectExpr("BIGINT(id) AS query", "rank", "item", "similarity")


def get_incremental_list_updates(
    published: DataFrame, vectors: DataFrame, ranking: Ranking = Ranking()
) -> DataFrame:
    """Return the packed lists that change when unpublished vectors are added, with their `previous` neighbours.

    Published products are compared only with the new vectors, so their own vectors must not have changed. A list is
    re-ranked only if a new vector reaches the similarity of its k-th entry.
    """
    thresholds = published.select(
        F.col(PRODUCT).alias("id"), F.get("similarities", ranking.k - 1).alias("bar")
    )
    new_vectors = materialise(vectors.join(thresholds, "id", "left_anti"))
    candidates, new_matches = run_concurrently(
        vectors.sparkSession,
        lambda: materialise(
            VectorSearch(new_vectors, ranking).challengers(
                vectors.join(thresholds, "id")
            )
        ),
        lambda: VectorSearch(vectors, ranking).neighbours(new_vectors),
    )
    affected_lists = published.join(
        candidates.selectExpr("query AS product_hash"), PRODUCT, "left_semi"
    )
    old_matches = unpack_neighbours(affected_lists).toDF(*candidates.columns)
    refreshed = pack_neighbours(
        best_matches(
            old_matches.unionByName(candidates).unionByName(new_matches), ranking
        ),
        new_vectors,
    )
    previous = published.selectExpr(PRODUCT, "neighbours AS previous")
    return refreshed.join(previous, PRODUCT, "left").filter(
        "NOT neighbours <=> previous"
    )


def compute_exposure(matches: DataFrame, products: DataFrame) -> DataFrame:
    """Count the lists each id in `products` appears in and find its best rank; counts are zero if never recommended."""
    n_products = max(products.count(), 1)
    occurrences = matches.select("item", "rank").unionByName(
        products.selectExpr("id AS item", "NULL AS rank")
    )
    return occurrences.groupBy(F.col("item").alias(PRODUCT)).agg(
        F.count("rank").alias("n_lists"),
        F.count_if(F.col("rank") == 1).alias("n_first"),
        F.min("rank").alias("best_rank"),
        (F.count("rank") / n_products).alias("list_share"),
    )


def compare_lists(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare each product's old and new packed lists by shared neighbours, Jaccard overlap and top neighbour."""
    joined = old.selectExpr(PRODUCT, "neighbours AS old").join(
        new.selectExpr(PRODUCT, "neighbours AS new"), PRODUCT
    )
    return joined.selectExpr(
        PRODUCT,
        "size(old) AS n_old",
        "size(new) AS n_new",
        "size(array_intersect(old, new)) AS n_shared",
        "try_divide(size(array_intersect(old, new)), size(array_union(old, new))) AS overlap",
        "coalesce(get(old, 0) = get(new, 0), false) AS same_best",
    )


def compare_models(
    old: DataFrame, new: DataFrame, ranking: Ranking = Ranking()
) -> DataFrame:
    """Run `compare_lists` for two sets of vectors, using only their common products as queries and candidates."""
    n_tasks = query_tasks(old.sparkSession, old.count())

    def build_lists(vectors: DataFrame, other_vectors: DataFrame) -> DataFrame:
        # Repartition here so the join and the search can share a partitioning, which saves a shuffle.
        common = vectors.join(other_vectors, "id", "left_semi").repartition(
            n_tasks, "id"
        )
        return find_packed_neighbours(materialise(common), ranking)

    return compare_lists(
        *run_concurrently(
            old.sparkSession,
            lambda: build_lists(old, new),
            lambda: build_lists(new, old),
        )
    )


def compute_hit_rates(trials: DataFrame, lists: DataFrame, k: int = 10) -> DataFrame:
    """Compute hit rate@n for n up to `k`: how often a trial's `target` is in the top n of its `source`'s packed list."""
    joined = skew_join(
        trials,
        lists.selectExpr("product_hash AS source", "neighbours"),
        "source",
        "left",
    )
    hit_counts_sql = ", ".join(
        f"count_if(place BETWEEN 1 AND {cutoff})" for cutoff in range(1, k + 1)
    )
    totals = joined.selectExpr(
        "array_position(neighbours, target) AS place"
    ).selectExpr(
        "count(*) AS n_trials",
        "count(place) AS n_covered",
        f"array({hit_counts_sql}) AS hits",
    )
    return totals.selectExpr("*", "posexplode(hits) AS (i, n_hits)").selectExpr(
        "i + 1 AS k",
        "n_trials",
        "n_covered",
        "n_hits",
        "try_divide(n_hits, n_trials) AS hit_rate",
    )
