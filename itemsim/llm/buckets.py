"""Candidate pair generation within buckets that preserves cluster connectivity without an all-pairs expansion.

A member is a row (bucket, doc_id, size, ...), where `size` is the document's shingle count. Its `reach` is an upper
bound on its shingle overlap with any document for which this is the first shared bucket.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from itemsim.llm.kernels.parity import find_candidate_pairs
from itemsim.llm.kernels.shingles import ROUNDING_TOLERANCE
from itemsim.operators.groups import skew_join
from itemsim.scratch import spill

_TILE_MEMBERS = 256


def drop_singleton_buckets(members: DataFrame) -> DataFrame:
    """Drop single-member buckets and add each remaining bucket's `n_members` and minimum size, `least_size`."""
    bucket_stats = members.groupBy("bucket").agg(
        F.count("*").alias("n_members"), F.min("size").alias("least_size")
    )
    return skew_join(members, bucket_stats.filter("n_members > 1"), "bucket")


def pair_with_bucket_centres(members: DataFrame, threshold: float) -> DataFrame:
    """Pair each member from `drop_singleton_buckets` with its bucket's centre, returning (doc_id, other_id).

    The centre is the member with the highest total `n_members` across all its buckets. In a cluster of near duplicates
    it is the original or close to it, so one comparison per document links nearly all of them.
    """
    centrality = members.groupBy("doc_id").agg(F.sum("n_members").alias("company"))
    centre = F.max(F.struct("company", "doc_id", "size")).alias("other")
    centres = members.join(centrality, "doc_id").groupBy("bucket").agg(centre)
    pairs = skew_join(members, centres, "bucket").filter("doc_id <> other.doc_id")
    ordered_ids = (
        "least(doc_id, other.doc_id) AS doc_id",
        "greatest(doc_id, other.doc_id) AS other_id",
    )
    return (
        pairs.filter(_meets_jaccard_threshold(F.least("size", "other.size"), threshold))
        .selectExpr(*ordered_ids)
        .distinct()
    )


def apply_prefix_filter(shingles: DataFrame, threshold: float) -> DataFrame:
    """Filter members (one per document shingle) to those needed to find every similar pair, and add `reach`.

    With shingles ordered rarest first, the first shingle shared by two similar documents must leave both with enough
    remaining shingles to meet the threshold. A member is therefore kept only if its `reach` is sufficient for its
    smallest possible match in the bucket. This stops common boilerplate from creating large buckets.
    """
    max_overlap = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("n_members"), "bucket")
    )
    smallest_match = F.struct(
        F.greatest("least_size", threshold * F.col("size")).alias("size")
    )
    bounded = drop_singleton_buckets(shingles).withColumns(
        {"reach": max_overlap, "other": smallest_match}
    )
    return bounded.filter(_meets_jaccard_threshold(F.col("reach"), threshold)).select(
        "bucket", "doc_id", "size", "reach"
    )


def get_unresolved_members(members: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple clusters, joined with `documents` (doc_id, parity, root).

    Also adds `is_outside` (not in the bucket's largest cluster) and the per-bucket counts `n_members` and `n_outside`.
    """
    clustered = spill(members.drop("n_members").join(documents, "doc_id"))
    cluster_sizes = clustered.groupBy("bucket", "root").count()
    bucket_stats = cluster_sizes.groupBy("bucket").agg(
        F.sum("count").alias("n_members"),
        (F.sum("count") - F.max("count")).alias("n_outside"),
        F.max(F.struct("count", "root"))["root"].alias("main_root"),
    )
    unresolved = skew_join(clustered, bucket_stats.filter("n_outside > 0"), "bucket")
    return unresolved.withColumn(
        "is_outside", F.col("root") != F.col("main_root")
    ).drop("main_root")


def generate_cross_cluster_pairs(
    members: DataFrame, n_probes: int, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Compare about `n_probes` members outside each bucket's largest cluster with its members from other clusters.

    Takes the output of `get_unresolved_members`. Returns the candidate pairs that pass the `reach` and parity filters,
    and the members still pending comparison. Large buckets are split into tiles of about `_TILE_MEMBERS` per side.
    """

    def generate_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pairs in find_candidate_pairs(batch["tile"], threshold):
                yield pa.record_batch(list(pairs), names=["doc_id", "other_id"])

    is_probe = F.col("is_outside") & (
        F.pmod(F.xxhash64("doc_id"), F.col("n_outside")) < n_probes
    )
    n_rows, n_columns = (
        f"({n} div {_TILE_MEMBERS} + 1)"
        for n in (f"least(n_outside, {n_probes})", "n_members")
    )
    hash_index = "pmod(hash(doc_id), {})".format
    all_indices = "explode(sequence(0, {} - 1))".format
    member_struct = "struct({} AS is_tried, doc_id, root, size, reach, parity)".format
    probes = members.filter(is_probe).selectExpr(
        "bucket", hash_index(n_rows), all_indices(n_columns), member_struct(True)
    )
    targets = members.selectExpr(
        "bucket", all_indices(n_rows), hash_index(n_columns), member_struct(False)
    )
    tile_members = probes.union(targets).toDF("bucket", "row", "column", "member")
    tiles = (
        tile_members.groupBy("bucket", "row", "column")
        .agg(F.collect_list("member").alias("tile"))
        .select("tile")
    )
    pending = members.filter(~is_probe & (F.col("n_outside") > n_probes)).select(
        "bucket", "doc_id", "size", "reach"
    )
    return (
        tiles.mapInArrow(
            generate_candidates, "doc_id BIGINT, other_id BIGINT"
        ).distinct(),
        pending,
    )


def _meets_jaccard_threshold(n_shared: Column, threshold: float) -> Column:
    """Check whether `n_shared` shingles give a member and `other` a Jaccard similarity of at least `threshold`."""
    return (
        n_shared
        >= threshold * (F.col("size") + F.col("other.size") - n_shared)
        - ROUNDING_TOLERANCE
    )
