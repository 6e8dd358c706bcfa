"""Apportion words and blocks among sources. All tables here have a few rows per source, or per source and shard."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from itemsim.session import task_count

_MIN_SHARDS_PER_TASK = 64
_MAX_SHARDS_PER_TASK = 1 << 14


def with_target_sizes(
    sources: DataFrame, fraction: float, max_epochs: int
) -> DataFrame:
    """Add `target` to (source_no, source_size, weight): each source's allocation of `fraction` times the total size.

    Targets are proportional to weight, capped at `max_epochs` times the source size, with the excess redistributed
    (water-filling). Sources reach their caps in order of size / weight. Assuming the first k are capped gives a lower
    bound on the words per unit of weight that is exact for the true k, so the maximum over all k is used.
    """
    weight = F.col("weight")
    cap = F.when(weight > 0, max_epochs * F.col("source_size")).otherwise(0)
    saturation_order = Window.orderBy(F.try_divide("source_size", weight), "source_no")
    all_sources = saturation_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding = saturation_order.rowsBetween(Window.unboundedPreceding, -1)
    remaining_budget = fraction * F.sum("source_size").over(all_sources) - F.zeroifnull(
        F.sum(cap).over(preceding)
    )
    remaining_weight = F.sum(weight).over(all_sources) - F.zeroifnull(
        F.sum(weight).over(preceding)
    )
    with_levels = sources.withColumn(
        "level", F.try_divide(remaining_budget, remaining_weight)
    )
    target = F.least(cap.cast("double"), weight * F.max("level").over(all_sources))
    return with_levels.withColumn("target", target).drop("level")


def compute_shard_quotas(
    sources: DataFrame, n_blocks: int, blocks_per_shard: int
) -> DataFrame:
    """Return each source's block range per shard as (source_no, shard, first_block, end_block).

    Input rows are (source_no, target). Allocation follows the Sainte-Laguë method: each block goes to the source with
    the highest quotient target / (2 * blocks allocated so far + 1), with ties going to the lower `source_no`. Every
    `blocks_per_shard` allocations form a shard, so each shard and each prefix of the shard sequence matches the target
    proportions as closely as whole blocks allow.

    Allocations are not enumerated. After n allocations, each of s sources has its rounded share of some number
    between n - s/2 and n + s/2, so only the few blocks within these bounds are ranked by quotient.
    """
    all_sources = Window.partitionBy()
    by_shard = Window.partitionBy("shard")
    shares = sources.filter("target > 0").select(
        "source_no",
        "target",
        (F.col("target") / F.sum("target").over(all_sources)).alias("share"),
        (F.count("*").over(all_sources) / 2).alias("margin"),
    )
    n_shards = max(n_blocks - 1, 0) // blocks_per_shard + 1
    n_tasks = task_count(
        sources.sparkSession, n_shards, _MIN_SHARDS_PER_TASK, _MAX_SHARDS_PER_TASK
    )
    candidates = (
        shares.repartition(n_tasks, "source_no")
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))))
        .withColumn(
            "n", F.expr(f"least((shard + 1L) * {blocks_per_shard}, {n_blocks})")
        )
        .withColumn(
            "certain", F.expr("greatest(floor(share * (n - margin) + 0.5D) - 1, 0)")
        )
        .repartition(n_tasks, "shard")
        .withColumn(
            "block",
            F.expr("explode(sequence(certain, floor(share * (n + margin) + 0.5D)))"),
        )
    )
    rank = F.row_number().over(
        by_shard.orderBy(
            F.desc(F.col("target") / (2 * F.col("block") + 1)), "source_no"
        )
    )
    n_remaining = F.col("n") - F.sum(F.expr("IF(block = certain, certain, 0)")).over(
        by_shard
    )
    allocations = candidates.withColumn("is_won", rank <= n_remaining).groupBy(
        "source_no", "shard"
    )
    totals = allocations.agg(
        (F.max("certain") + F.count_if("is_won")).alias("end_block")
    )
    first_block = F.lag("end_block", 1, 0).over(
        Window.partitionBy("source_no").orderBy("shard")
    )
    quotas = totals.select(
        "source_no", "shard", first_block.alias("first_block"), "end_block"
    )
    return quotas.filter("end_block > first_block")
