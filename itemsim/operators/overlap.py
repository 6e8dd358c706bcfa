"""Model-free product similarity based on shared users.

All results are exact. A product's most active users would pair it with much of the catalogue, so to limit cost
they are excluded from candidate generation and looked up only for the remaining candidate pairs
(prefix filtering; Bayardo, Ma and Srikant, 2007).
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from itemsim.functions.hashing import set_fingerprint
from itemsim.operators.events import PAIR_KEY, PRODUCT, USER
from itemsim.operators.groups import top_n_per_group, skew_join
from itemsim.operators.search.ranking import COSINE_STEPS
from itemsim.scratch import (
    materialise,
    materialise_with_count,
    materialise_with_metrics,
)
from itemsim.session import task_count

TILE_PRODUCTS = 512
MIN_LENGTH = 1e-6
# A product is popular if it has more than 1/MAX_POPULAR of all entries, so fewer than MAX_POPULAR products qualify.
MAX_POPULAR = 4096

_OTHER = "other_product_hash"
_TILE = [USER, "tile_row", "tile_column"]
_ENTRIES_PER_TASK = 10_000, 200_000
# A stripe aggregation task holds both the partial and final aggregates of its pairs, so it gets less input.
_STRIPE_TASKS_PER_TILE_TASK = 4
# Excluding slightly fewer users than allowed lets the overlap count of the remaining users prune most candidates.
_SHARE_LEFT_OUT = 0.8


def co_review_neighbours(pairs: DataFrame, k: int = 10) -> DataFrame:
    """Return each product's top `k` neighbours by Jaccard similarity of user sets, requiring two or more shared users."""
    entries, n_pairs = _with_user_totals(pairs)
    jaccard = F.expr("n_shared / (mass + other_mass - n_shared)")
    return _find_top_k_neighbours(
        entries.withColumn("weight", F.lit(1.0)), n_pairs, jaccard, jaccard, k
    )


def rating_cosine_neighbours(ratings: DataFrame, k: int = 10) -> DataFrame:
    """Return each product's top `k` neighbours by adjusted cosine similarity (ratings centred on each user's mean).

    Expects one rating per (product, user). Neighbours share at least two users and have a positive cosine when
    rounded to nine decimal places.
    """
    with_means, n_ratings = _with_user_totals(
        ratings.select(*PAIR_KEY, "rating"), F.avg("rating").alias("mean")
    )
    entries = with_means.selectExpr(*PAIR_KEY, "activity", "rating - mean AS weight")
    cosine = F.expr("dot / (sqrt(mass) * sqrt(other_mass))")
    return _find_top_k_neighbours(
        entries, n_ratings, cosine, F.rint(cosine * COSINE_STEPS), k
    )


def strong_pairs(pairs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return (product_hash, other_hash, n_shared, similarity) for pairs with Jaccard similarity >= `threshold`.

    Products need at least two users. If a product must share n users to reach the threshold, up to n - 1 users can
    be excluded, and every qualifying pair still shares one of the rest. The smaller product of a pair must share
    more of its users than the larger one, so it can exclude more.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")

    def jaccard(n_shared: Column) -> Column:
        return n_shared / (F.col("size") + F.col("other_size") - n_shared)

    entries, n_pairs = _with_user_totals(pairs)
    cutoffs = _compute_activity_cutoffs(entries, threshold, _is_heavy_user(n_pairs))
    members = materialise(skew_join(entries, cutoffs, PRODUCT))
    smaller, larger = (
        members.select(*PAIR_KEY, "activity", "size", f"{role}.*").filter(
            "activity > 1 AND activity < cutoff"
        )
        for role in ("as_smaller", "as_larger")
    )
    cooccurrences = _meetings(smaller, n_pairs, larger).filter(
        f"(size, {PRODUCT}) < (other_size, {_OTHER})"
    )
    # Any shared user not counted here was excluded by the product with the lower cutoff.
    oriented = cooccurrences.filter(
        jaccard(F.least("size", "other_size")) >= threshold
    ).selectExpr(
        f"IF(cutoff <= other_cutoff, {PRODUCT}, {_OTHER}) AS {PRODUCT}",
        f"IF(cutoff <= other_cutoff, {_OTHER}, {PRODUCT}) AS partner",
        "IF(cutoff <= other_cutoff, n_left_out, other_n_left_out) AS n_open",
        "least(cutoff, other_cutoff) AS cutoff",
        "size",
        "other_size",
    )
    candidates = oriented.groupBy(*oriented.columns).agg(F.count("*").alias("n_met"))
    viable_candidates = candidates.filter(
        jaccard(F.expr("least(n_met + n_open, size, other_size)")) >= threshold
    )

    by_cutoff = members.selectExpr(
        "*",
        "explode(array_distinct(array(as_smaller.cutoff, as_larger.cutoff))) AS cutoff",
    )
    excluded_users = by_cutoff.filter("activity >= cutoff").select(*PAIR_KEY, "cutoff")
    users_to_check = skew_join(
        viable_candidates, excluded_users, [PRODUCT, "cutoff"], "left"
    )
    partner_users = entries.selectExpr(
        "product_hash AS partner", USER, "true AS is_shared"
    )
    by_pair = skew_join(
        users_to_check, partner_users, [USER, "partner"], "left"
    ).groupBy(PRODUCT, "partner", "size", "other_size")
    totals = by_pair.agg((F.max("n_met") + F.count("is_shared")).alias("n_shared"))
    return totals.select(
        F.least(PRODUCT, "partner").alias(PRODUCT),
        F.greatest(PRODUCT, "partner").alias("other_hash"),
        "n_shared",
        jaccard(F.col("n_shared")).alias("similarity"),
    ).filter(F.col("similarity") >= threshold)


def with_shared_users(lists: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add `n_shared`, the number of users who reviewed both products, to each (product_hash, neighbour_hash, ...) row.

    Only the less reviewed product's users are looked up, so a popular product that appears in every list adds no cost.
    """
    lists = materialise(lists)
    pairs = materialise(pairs)
    join_keys = [PRODUCT, "neighbour_hash"]
    sizes = pairs.groupBy(PRODUCT).count()
    with_sizes = skew_join(
        skew_join(lists, sizes, PRODUCT),
        sizes.toDF("neighbour_hash", "neighbour_count"),
        "neighbour_hash",
    )
    oriented = with_sizes.selectExpr(
        *join_keys,
        "IF(count <= neighbour_count, product_hash, neighbour_hash) AS rarer",
        "IF(count <= neighbour_count, neighbour_hash, product_hash) AS partner",
    )
    users = skew_join(
        oriented, pairs.selectExpr("product_hash AS rarer", USER), "rarer"
    )
    shared = skew_join(
        users,
        pairs.selectExpr("product_hash AS partner", USER),
        [USER, "partner"],
        "left_semi",
    )
    counts = shared.groupBy(*join_keys).agg(F.count("*").alias("n_shared"))
    return lists.join(counts, join_keys, "left").select(
        *lists.columns, F.zeroifnull("n_shared").alias("n_shared")
    )


def _find_top_k_neighbours(
    entries: DataFrame, n_entries: int, similarity: Column, rank_score: Column, k: int
) -> DataFrame:
    """Build top-k lists from (product_hash, user_hash, activity, weight); `mass` is a product's squared L2 norm.

    Candidate pairs are generated from regular users only. Each product has an array of its heavy users (`busy`),
    which completes the pair totals, and `_pairs_via_heavy_users` adds the few other pairs that can reach the top k.

    Among products with identical entries, only the first k + 1 are compared: tie-breaking excludes the rest from
    every list, and they reuse the list of the last one compared.
    """
    heavy_user_array = F.sort_array(
        F.collect_list(F.struct("activity", USER, "weight"))
    )
    heavy_users = (
        entries.filter(_is_heavy_user(n_entries))
        .groupBy(PRODUCT)
        .agg(heavy_user_array.alias("busy"))
    )
    profiles = entries.groupBy(PRODUCT).agg(
        set_fingerprint(USER, "weight").alias("profile"),
        F.sum(F.col("weight") * F.col("weight")).alias("mass"),
    )
    eligible = profiles.filter(
        (F.col("profile.n") >= 2) & (F.sqrt("mass") >= MIN_LENGTH)
    )
    products, n_products = materialise_with_count(
        eligible.join(heavy_users, PRODUCT, "left")
    )
    is_popular = F.col("profile.n") * MAX_POPULAR > n_entries
    compared, metrics = materialise_with_metrics(
        top_n_per_group(products, ["profile.high", "profile"], [PRODUCT], k + 1),
        n_products=F.count("*"),
        n_entries=F.zeroifnull(F.sum("profile.n")),
        n_popular_entries=F.zeroifnull(F.sum(F.when(is_popular, F.col("profile.n")))),
        n_open=F.count("busy"),
        n_crowded=F.count_if(F.size("busy") >= 2),
        n_wide=F.count_if(F.col(PRODUCT).try_cast("int").isNull()),
    )

    product_attrs = compared.select(PRODUCT, "mass", "busy")
    # Looking up an entry's product costs about as much as generating one pair. Unless heavy-user flags are needed,
    # it is only worthwhile for users active enough to be expected to have a product excluded from the comparison.
    excluded_fraction = 1 - metrics["n_entries"] / max(n_entries, 1)
    needs_lookup = (
        F.lit(True) if metrics["n_open"] else F.col("activity") * excluded_fraction >= 1
    )
    popular = (
        compared.filter(is_popular).select(PRODUCT)
        if 2 * metrics["n_popular_entries"] < n_entries
        else None
    )
    # Id hashes are 32-bit, so storing them as int halves their size in an array.
    id_type = dict(entries.dtypes)[PRODUCT]
    id_type = "int" if id_type == "bigint" and not metrics["n_wide"] else id_type
    regular_entries = entries.filter(~_is_heavy_user(n_entries))
    candidates = _pairs_via_regular_users(
        regular_entries, n_entries, product_attrs, needs_lookup, popular, id_type
    )
    if metrics["n_crowded"]:
        candidates = materialise(candidates)
        heavy_pairs = _pairs_via_heavy_users(
            product_attrs.filter("size(busy) >= 2"),
            candidates,
            n_entries,
            similarity,
            k,
        )
        candidates = candidates.join(heavy_pairs, [PRODUCT, _OTHER], "full").fillna(
            0, ["n_met", "met_dot"]
        )
    # Only heavy users can still make a non-positive dot product positive.
    directed = _pair_totals(
        candidates.filter("met_dot > 0 OR is_open IS NOT FALSE"), product_attrs
    ).select(
        F.expr(
            f"stack(2, {PRODUCT}, {_OTHER}, {_OTHER}, {PRODUCT}) AS (source, neighbour_hash)"
        ),
        "n_shared",
        similarity.alias("similarity"),
        rank_score.alias("merit"),
    )
    lists = top_n_per_group(
        directed.filter("merit > 0"), ["source"], [F.desc("merit"), "neighbour_hash"], k
    )
    if metrics["n_products"] == n_products:
        return lists.selectExpr(
            f"source AS {PRODUCT}", "rank", "neighbour_hash", "n_shared", "similarity"
        )
    representatives = compared.filter(F.col("rank") == k + 1).select(
        "profile", F.col(PRODUCT).alias("stand_in")
    )
    sources = skew_join(products, representatives, "profile", "left").withColumn(
        "source", F.least(PRODUCT, "stand_in")
    )
    return skew_join(sources, lists, "source").select(
        PRODUCT, "rank", "neighbour_hash", "n_shared", "similarity"
    )


def _pairs_via_regular_users(
    entries: DataFrame,
    n_entries: int,
    products: DataFrame,
    needs_lookup: Column,
    popular: DataFrame | None,
    id_type: str,
) -> DataFrame:
    """Return (product_hash, other_product_hash, n_met, met_dot, is_open) for pairs that may share at least two users.

    `is_open` is true if both products have heavy users. Entries that skip the lookup in `products` have it set to
    false, and may add pairs with products outside `products`, which have no `mass` and so never appear in a list.

    Pairs of `popular` products co-occur often, so they are pre-aggregated before the shuffle. Most other pairs
    co-occur only once; they are shuffled as stripes and exploded only in the task that can filter them out. This gains
    little when popular products account for most entries. If `popular` is None, all pairs are pre-aggregated.
    """

    def aggregate_pairs(cooccurrences: DataFrame) -> DataFrame:
        totals = cooccurrences.groupBy(PRODUCT, _OTHER).agg(
            F.count("*").alias("n_met"),
            F.sum(F.col("weight") * F.col("other_weight")).alias("met_dot"),
            F.bool_and(F.col("is_open") & F.col("other_is_open")).alias("is_open"),
        )
        return totals.filter("n_met >= 2 OR is_open")

    def preaggregate_pairs(members: DataFrame) -> DataFrame:
        return aggregate_pairs(
            _meetings(members, n_entries).filter(F.col(PRODUCT) < F.col(_OTHER))
        )

    entries = entries.filter("activity > 1")
    flags = products.selectExpr(PRODUCT, "busy IS NOT NULL AS is_open")
    unchecked = entries.filter(~needs_lookup).withColumn("is_open", F.lit(False))
    members = skew_join(entries.filter(needs_lookup), flags, PRODUCT).unionByName(
        unchecked
    )
    if popular is None:
        return preaggregate_pairs(members)
    members = members.join(
        F.broadcast(popular.withColumn("is_popular", F.lit(True))), PRODUCT, "left"
    )
    frequent_pairs = preaggregate_pairs(members.filter("is_popular").drop("is_popular"))
    rare_pairs = aggregate_pairs(
        _striped_meetings(members.fillna(False, "is_popular"), n_entries, id_type)
    )
    return frequent_pairs.unionByName(
        rare_pairs.select(*_canonical_pair(), "n_met", "met_dot", "is_open")
    )


def _striped_meetings(members: DataFrame, n_entries: int, id_type: str) -> DataFrame:
    """Emit each co-occurrence involving a non-popular product once, partitioned by that product (`product_hash`).

    Shuffles one stripe per member: an array of the products paired with it for that user (Lin and Dyer, "Data-Intensive
    Text Processing with MapReduce", 2010). A popular product is never a stripe key, so no task collects all its users.
    Partner ids are cast to `id_type` for the shuffle, and those that don't fit are dropped.
    """

    def partner_values_sql(array_col: str) -> str:
        tail = f"slice({array_col}, place + 2, size({array_col}))"
        return f"IF(tile_row = tile_column, {tail}, filter({tail}, (x, i) -> sides[place + 1 + i] <> sides[place]))"

    tiles = _tiles(
        members.select(USER, "activity", "is_popular", PRODUCT, "weight", "is_open"),
        n_entries,
    )
    tile_arrays = tiles.withColumn("present", F.sort_array("present")).selectExpr(
        "*",
        f"try_cast(present.{PRODUCT} AS ARRAY<{id_type}>) AS ids",
        "present.weight AS weights",
        "present.is_open AS are_open",
        "present.side AS sides",
    )
    # Use an outer explode: otherwise Spark builds each array twice, once just to check whether it is empty.
    exploded = tile_arrays.selectExpr(
        "*", "posexplode_outer(present) AS (place, owner)"
    )
    stripes = exploded.filter(
        "NOT owner.is_popular AND place + 1 < size(ids)"
    ).selectExpr(
        *[f"owner.{field}" for field in (PRODUCT, "weight", "is_open")],
        f"{partner_values_sql('ids')} AS ids",
        f"{partner_values_sql('weights')} AS weights",
        f"IF(owner.is_open, {partner_values_sql('are_open')}, NULL) AS are_open",
    )
    return (
        stripes.repartition(
            _STRIPE_TASKS_PER_TILE_TASK * _tile_task_count(members, n_entries), PRODUCT
        )
        .selectExpr("*", f"posexplode_outer(ids) AS (place, {_OTHER})")
        .selectExpr(
            "*", "weights[place] AS other_weight", "are_open[place] AS other_is_open"
        )
        .filter(F.col(PRODUCT) != F.col(_OTHER))
    )


def _pairs_via_heavy_users(
    products: DataFrame,
    regular_pairs: DataFrame,
    n_entries: int,
    similarity: Column,
    k: int,
) -> DataFrame:
    """Return (product_hash, other_product_hash) for pairs that can reach the top k through heavy users alone.

    Products are grouped by their heavy users and weights. Within a group, the lowest-norm products always rank highest
    as candidates, and all members agree on the ranking of products that share the same number of heavy users with them.
    So one representative per group is paired with only the lowest-norm products of each group. A product then needs the
    top k + 1 of its group's ranking, plus one for each partner with a negative dot product over regular users.
    """
    negative_pairs = (
        regular_pairs.filter("met_dot < 0")
        .select(F.explode(F.array(PRODUCT, _OTHER)).alias(PRODUCT))
        .groupBy(PRODUCT)
    )
    depths = products.join(negative_pairs.count(), PRODUCT, "left").withColumn(
        "depth", k + 1 + F.zeroifnull("count")
    )
    groups, metrics = materialise_with_metrics(
        depths.groupBy("busy").agg(
            F.min(PRODUCT).alias("speaker"), F.max("depth").alias("depth")
        ),
        depth=F.max("depth"),
    )
    # Round so that squared norms differing only by floating-point summation order tie, as their similarities will.
    lowest_norm = top_n_per_group(
        products, ["busy"], [F.round("mass", 10), PRODUCT], metrics["depth"]
    )
    # Products that share two heavy users must share one that is not the most active user of either.
    representatives, candidates = (
        rows.selectExpr(
            f"{id_col} AS {PRODUCT}", "inline(slice(busy, 1, size(busy) - 1))"
        ).drop("weight")
        for rows, id_col in ((groups, "speaker"), (lowest_norm, PRODUCT))
    )
    pairs = _meetings(representatives, n_entries, candidates).selectExpr(
        PRODUCT, _OTHER, "0 AS n_met", "0D AS met_dot"
    )
    order = [F.desc(F.round(similarity, 13)), _OTHER]
    rankings = top_n_per_group(
        _pair_totals(pairs.distinct(), products),
        [PRODUCT, "n_shared"],
        order,
        metrics["depth"],
    )
    needed_ranks = skew_join(depths, groups.drop("depth"), "busy").withColumn(
        "rank", F.expr("explode(sequence(1, INT(depth)))")
    )
    selected = skew_join(
        needed_ranks,
        rankings.selectExpr(f"{PRODUCT} AS speaker", "rank", _OTHER),
        ["speaker", "rank"],
    )
    return (
        selected.filter(F.col(PRODUCT) != F.col(_OTHER))
        .select(*_canonical_pair())
        .distinct()
    )


def _pair_totals(candidates: DataFrame, products: DataFrame) -> DataFrame:
    """Return `n_shared`, the dot product and both squared norms for pairs sharing two or more users, heavy ones included."""
    dot_terms = "transform(busy, a -> a.weight * get(filter(other_busy, b -> b.user_hash = a.user_hash), 0).weight)"
    enriched = skew_join(
        skew_join(candidates, products, PRODUCT, "left"),
        _with_other_prefix(products),
        _OTHER,
        "left",
    )
    return enriched.selectExpr(
        PRODUCT,
        _OTHER,
        "mass",
        "other_mass",
        "n_met + coalesce(array_size(array_intersect(busy.user_hash, other_busy.user_hash)), 0) AS n_shared",
        f"met_dot + coalesce(aggregate({dot_terms}, 0D, (total, term) -> total + coalesce(term, 0)), 0) AS dot",
    ).filter("n_shared >= 2")


def _meetings(
    members: DataFrame, n_entries: int, others: DataFrame | None = None
) -> DataFrame:
    """Generate co-occurrences by joining `members` (user_hash, activity, product_hash, ...) to itself or `others` on user.

    Users with many products are split into tiles of at most about `TILE_PRODUCTS` products per side.
    """
    attr_cols = members.drop(USER, "activity").columns
    if others is None:
        aliases = ", ".join(f"other_{column}" for column in (*attr_cols, "side"))
        tiles = _tiles(members, n_entries)
        pairs = tiles.selectExpr("*", "inline(present)").selectExpr(
            "*", f"inline(present) AS ({aliases})"
        )
        return pairs.filter("tile_row = tile_column OR side <> other_side").drop(
            "present", "side", "other_side"
        )
    (own_row, all_rows), (own_column, all_columns) = _tile_sides_sql(
        "count"
    ), _tile_sides_sql("activity")
    counts = materialise(members.groupBy(USER).count())
    n_partitions = _tile_task_count(members, n_entries)
    members = skew_join(members, counts, USER)
    others = skew_join(others, counts, USER)
    other_attr_cols = [f"{attr} AS other_{attr}" for attr in attr_cols]
    left = members.selectExpr(
        USER, f"{own_row} AS tile_row", f"{all_columns} AS tile_column", *attr_cols
    )
    right = others.selectExpr(
        USER,
        f"{all_rows} AS tile_row",
        f"{own_column} AS tile_column",
        *other_attr_cols,
    )
    return left.repartition(n_partitions, *_TILE).join(
        right.repartition(n_partitions, *_TILE).hint("merge"), _TILE
    )


def _tiles(members: DataFrame, n_entries: int) -> DataFrame:
    """Return one row per user and tile, collecting its members into `present`, each tagged with its `side`."""
    (own_side, all_sides), attr_cols = (
        _tile_sides_sql("activity"),
        members.drop(USER, "activity").columns,
    )
    # A tile and its transpose have the same members, so a single shuffle co-locates both sides of both tiles.
    tiled = members.selectExpr(
        "*", f"{own_side} AS side", f"{all_sides} AS facing"
    ).selectExpr(
        USER,
        "least(side, facing) AS tile_row",
        "greatest(side, facing) AS tile_column",
        "side",
        *attr_cols,
    )
    tile_members = F.collect_list(F.struct(*attr_cols, "side")).alias("present")
    return (
        tiled.repartition(_tile_task_count(members, n_entries), *_TILE)
        .groupBy(*_TILE)
        .agg(tile_members)
    )


def _tile_sides_sql(n_products: str) -> tuple[str, str]:
    """Return SQL for a member's tile side (hash bucket) and for all sides, given the user's product count column."""
    n_sides = f"coalesce({n_products} div {TILE_PRODUCTS} + 1, 1)"
    return (
        f"pmod(xxhash64({PRODUCT}), {n_sides})",
        f"explode(sequence(0, {n_sides} - 1))",
    )


def _tile_task_count(members: DataFrame, n_entries: int) -> int:
    return task_count(members.sparkSession, n_entries, *_ENTRIES_PER_TASK)


def _canonical_pair() -> tuple[Column, Column]:
    """Return a pair's product columns with the smaller hash first."""
    return F.least(PRODUCT, _OTHER).alias(PRODUCT), F.greatest(PRODUCT, _OTHER).alias(
        _OTHER
    )


def _is_heavy_user(n_entries: int) -> Column:
    """Check whether a user has over `TILE_PRODUCTS` products and would generate more pairs than there are entries."""
    return F.col("activity") > max(math.isqrt(2 * n_entries), TILE_PRODUCTS)


def _compute_activity_cutoffs(
    entries: DataFrame, threshold: float, is_heavy: Column
) -> DataFrame:
    """Return each product's `size` and, for each role in a pair, its activity cutoff and number of excluded users.

    Users at or above the cutoff are excluded. The windows run over an activity histogram, which stays small even
    for a popular product.
    """
    product_window = Window.partitionBy(PRODUCT)
    histogram = (
        entries.groupBy(PRODUCT, "activity")
        .count()
        .withColumn(
            "n_as_busy", F.sum("count").over(product_window.orderBy(F.desc("activity")))
        )
        .withColumn("size", F.sum("count").over(product_window))
    )
    size = F.col("size")
    activity = F.col("activity")
    cumulative_users = F.col("n_as_busy")

    def compute_cutoff(min_partner_size: Column) -> Column:
        max_excluded = (
            F.ceil(threshold / (1 + threshold) * (size + min_partner_size) - 1e-6) - 1
        )
        is_excluded = cumulative_users <= F.when(is_heavy, max_excluded).otherwise(
            F.ceil(_SHARE_LEFT_OUT * max_excluded)
        )
        return F.struct(
            F.coalesce(F.min(F.when(is_excluded, activity)), F.max(activity) + 1).alias(
                "cutoff"
            ),
            F.zeroifnull(F.max(F.when(is_excluded, cumulative_users))).alias(
                "n_left_out"
            ),
        )

    cutoffs = compute_cutoff(size).alias("as_smaller"), compute_cutoff(
        F.greatest(threshold * size, F.lit(2))
    ).alias("as_larger")
    return histogram.filter(size >= 2).groupBy(PRODUCT, "size").agg(*cutoffs)


def _with_user_totals(pairs: DataFrame, *extra_aggs: Column) -> tuple[DataFrame, int]:
    """Add each user's pair count (`activity`) and any extra aggregates; return the result and the total pair count."""
    pairs, n_pairs = materialise_with_count(pairs)
    user_totals = pairs.groupBy(USER).agg(F.count("*").alias("activity"), *extra_aggs)
    return materialise(skew_join(pairs, user_totals, USER, "left")), n_pairs


def _with_other_prefix(rows: DataFrame) -> DataFrame:
    return rows.toDF(*[f"other_{column}" for column in rows.columns])
