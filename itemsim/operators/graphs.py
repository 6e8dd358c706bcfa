"""Graph algorithms for the bipartite user-product graph and the nearest-neighbour graph."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from itemsim.operators.components import find_connected_components
from itemsim.operators.events import UNPIVOT_SIDES_SQL, PAIR_KEY, PRODUCT, USER
from itemsim.operators.groups import skew_join, filter_small_groups
from itemsim.scratch import materialise, materialise_with_metrics


def find_rating_components(pairs: DataFrame) -> DataFrame:
    """Return (side, id_hash, component, n_products, n_users), labelling each component by its smallest product hash.

    Each user is first merged into their product with the smallest hash, leaving a product-only graph.
    """
    pairs = materialise(pairs)
    min_product_by_user = pairs.groupBy(USER).agg(F.min(PRODUCT).alias("node"))
    roots = find_connected_components(
        skew_join(pairs, min_product_by_user, USER, "left").select(PRODUCT, "node")
    )
    users = skew_join(min_product_by_user, roots, "node", "left").selectExpr(
        "'user' AS side", "user_hash AS id_hash", "root"
    )
    members = materialise(
        roots.selectExpr("'product' AS side", "node AS id_hash", "root").unionByName(
            users
        )
    )
    is_product = F.col("side") == "product"
    components = members.groupBy("root").agg(
        F.min(F.when(is_product, F.col("id_hash"))).alias("component"),
        F.count_if(is_product).alias("n_products"),
        F.count_if(~is_product).alias("n_users"),
    )
    return skew_join(members, components, "root", "left").drop("root")


def find_k_core(ratings: DataFrame, min_degree: int = 2) -> DataFrame:
    """Return the largest subset of ratings in which every product and user has at least `min_degree` neighbours.

    An id with exactly `min_degree` pairs loses all of them once it loses one, so removals cascade through such ids.
    Each pass therefore removes a whole connected chain of pairs, however long, instead of just its two ends.
    """
    pairs = materialise(
        ratings.select(*PAIR_KEY)
        .distinct()
        .withColumn("node", F.monotonically_increasing_id())
    )
    id_cols = ["id_hash", "side"]
    while True:
        low_degree_pairs = filter_small_groups(
            pairs.selectExpr("node", UNPIVOT_SIDES_SQL), id_cols, min_degree + 1
        )
        first_pair = F.min("node").over(Window.partitionBy(*id_cols))
        is_below_min_degree = F.col("group_size") < min_degree
        edges = low_degree_pairs.select(
            "node", first_pair.alias("other"), is_below_min_degree.alias("falls")
        )
        edges, metrics = materialise_with_metrics(edges, n_falling=F.count_if("falls"))
        if not metrics["n_falling"]:
            return skew_join(ratings, pairs, PAIR_KEY, "left_semi")
        components = find_connected_components(edges.drop("falls"))
        roots_to_prune = (
            components.join(edges.filter("falls"), "node", "left_semi")
            .select("root")
            .distinct()
        )
        pairs = materialise(
            pairs.join(
                skew_join(components, roots_to_prune, "root", "left_semi"),
                "node",
                "left_anti",
            )
        )


def find_mutual_neighbour_clusters(
    matches: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the connected component and degree of each product (`id`) in the mutual nearest-neighbour graph."""
    pairs = matches.groupBy(
        F.least("query", "item").alias("low"), F.greatest("query", "item").alias("high")
    ).count()
    mutual_edges = materialise(pairs.filter("count = 2").drop("count"))
    degrees = (
        mutual_edges.select(F.explode(F.array("low", "high")).alias("node"))
        .groupBy("node")
        .count()
    )
    members = materialise(
        products.selectExpr("id AS node")
        .join(degrees, "node", "left")
        .join(find_connected_components(mutual_edges), "node", "left")
        .selectExpr(
            "node AS product_hash",
            "coalesce(root, node) AS root",
            "INT(coalesce(count, 0)) AS n_links",
        )
    )
    clusters = members.groupBy("root").agg(
        F.min(PRODUCT).alias("family_hash"), F.count("*").alias("family_size")
    )
    return skew_join(members, clusters, "root", "left").select(
        PRODUCT, "family_hash", "family_size", "n_links"
    )
