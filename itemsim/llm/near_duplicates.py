"""Near-duplicate document clustering with Order MinHash (Marçais, DeBlasio, Pandey and Kingsford, 2019).

Documents that share a sketch key are candidate pairs, which are verified by comparing their texts. Bucket members are
first compared with the bucket centre, and after that only with members of other clusters.
"""

import hashlib
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemsim.llm import buckets
from itemsim.llm.frames import (
    Arrays,
    filter_by_ids,
    flat_map_texts,
    deduplicate_by_doc_id,
    make_text_udf,
    with_struct_fields,
)
from itemsim.llm.kernels.parity import compute_parity_bitmaps
from itemsim.llm.kernels.shingles import (
    are_similar,
    compute_order_minhash,
    shingle_texts,
)
from itemsim.operators.components import find_connected_components
from itemsim.operators.groups import skew_join
from itemsim.scratch import spill, spill_counting

# Documents in buckets above this size are re-bucketed by their rare shingles, which shuffles one row per shingle.
CROWD = 4096
# Out-of-cluster members compared per bucket in the first pass. The quota grows by this factor in each later pass.
QUOTA = 128

_SKETCH = "digest BINARY, size BIGINT, keys ARRAY<BIGINT>, parity ARRAY<BIGINT>"
_VERIFIED_BYTES = 2 << 20


@dataclass(frozen=True)
class SimilaritySettings:
    """Near-duplicate threshold and sketch parameters. Matching ignores case and the type of whitespace.

    Two measures must both reach `threshold`: the multiset Jaccard similarity over shingles of `shingle_words` words,
    and one minus the word-level edit distance divided by the longer length. Texts with the same passages in a
    different order therefore don't match.

    The collision probability per key is about the Jaccard similarity to the power of `shingles_per_key`. With the
    defaults, one in twenty million pairs at the threshold shares no key.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_keys: int = 32
    shingles_per_key: int = 4

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.n_keys, self.shingles_per_key) < 1
        ):
            raise ValueError(
                "threshold must be above 0 and at most 1, and the other settings positive"
            )


def find_duplicate_clusters(
    docs: DataFrame, likeness: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return (doc_id, class_id) for every document, where `class_id` is the smallest id in its duplicate cluster.

    Clusters are connected components of near duplicates. Texts shorter than a shingle only match texts with the same
    words, and null and empty texts form one cluster. Rows are deduplicated first, see `deduplicate_by_doc_id`.
    """
    return _cluster_documents(
        deduplicate_by_doc_id(docs.select("doc_id", "text")), likeness
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, with all its columns. See `find_duplicate_clusters`."""
    docs = deduplicate_by_doc_id(docs)
    duplicate_ids = (
        _cluster_documents(docs, likeness).filter("doc_id <> class_id").select("doc_id")
    )
    return filter_by_ids(docs, *spill_counting(duplicate_ids), "left_anti")


def _cluster_documents(docs: DataFrame, likeness: SimilaritySettings) -> DataFrame:
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    sketch_udf = make_text_udf(partial(_compute_sketches, likeness=likeness), _SKETCH)
    sketches = spill(with_struct_fields(texts, sketch_udf("text")).drop("text"))
    unique_docs = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        F.first("size").alias("size"),
        F.first("keys").alias("keys"),
    )
    members = unique_docs.filter("size > 0").select(
        F.explode("keys").alias("bucket"), "doc_id", "size"
    )
    roots = _link_near_duplicates(
        spill(buckets.drop_singleton_buckets(members)), texts, sketches, likeness
    )

    min_ids = skew_join(
        roots, roots.groupBy("root").agg(F.min("node").alias("least_id")), "root"
    )
    nodes = skew_join(
        sketches, unique_docs.selectExpr("digest", "doc_id AS node"), "digest"
    )
    return skew_join(nodes, min_ids, "node", "left").select(
        "doc_id", F.coalesce("least_id", "node").alias("class_id")
    )


def _link_near_duplicates(
    members: DataFrame,
    texts: DataFrame,
    sketches: DataFrame,
    likeness: SimilaritySettings,
) -> DataFrame:
    """Return (node, root) for documents with a near duplicate, equivalent to an all-pairs comparison per bucket."""
    candidates = spill_counting(members.select("doc_id").distinct())
    parity = filter_by_ids(sketches.select("doc_id", "parity"), *candidates)
    clusters = _Links(spill(filter_by_ids(texts, *candidates)), parity, likeness)
    clusters.verify(buckets.pair_with_bucket_centres(members, likeness.threshold))

    pending = _get_remaining_members(members, clusters, likeness)
    quota = QUOTA
    while not pending.isEmpty():
        unresolved = spill(
            buckets.get_unresolved_members(pending, clusters.documents())
        )
        pairs, pending = buckets.generate_cross_cluster_pairs(
            unresolved, quota, likeness.threshold
        )
        clusters.verify(pairs)
        quota *= QUOTA
    return clusters.roots


def _get_remaining_members(
    members: DataFrame, clusters: "_Links", likeness: SimilaritySettings
) -> DataFrame:
    """Return the members still to be compared, re-bucketing those in oversized buckets that span several clusters."""
    regular = members.filter(F.col("n_members").between(3, CROWD)).selectExpr(
        "bucket", "doc_id", "size", "size AS reach"
    )
    oversized = members.filter(F.col("n_members") > CROWD)
    if oversized.isEmpty():
        return regular
    unresolved = spill_counting(
        buckets.get_unresolved_members(oversized, clusters.documents())
        .select("doc_id")
        .distinct()
    )
    explode_shingles = partial(_explode_shingles, width=likeness.shingle_words)
    shingles = flat_map_texts(
        filter_by_ids(clusters.texts, *unresolved),
        explode_shingles,
        "doc_id BIGINT, size BIGINT, bucket BIGINT",
    )
    return regular.unionByName(
        spill(buckets.apply_prefix_filter(spill(shingles), likeness.threshold))
    )


class _Links:
    """Tracks, in `roots`, the clusters formed by the pairs verified so far among the documents in `texts`."""

    def __init__(
        self, texts: DataFrame, parity: DataFrame, likeness: SimilaritySettings
    ):
        self.texts, self._parity = texts, parity
        self.roots = texts.limit(0).selectExpr("doc_id AS node", "doc_id AS root")
        self._tried = self.roots.toDF("doc_id", "other_id")
        self._compare = make_text_udf(
            partial(_compare, likeness=likeness), "is_similar BOOLEAN", _VERIFIED_BYTES
        )

    def documents(self) -> DataFrame:
        """Return (doc_id, parity, root). An unmatched document is its own root."""
        joined = self._parity.join(self.roots.toDF("doc_id", "root"), "doc_id", "left")
        return joined.withColumn("root", F.coalesce("root", "doc_id"))

    def verify(self, pairs: DataFrame) -> None:
        """Compare the texts of the (doc_id, other_id) pairs not yet checked, and merge the clusters of any matches."""
        pairs, n_pairs = spill_counting(
            pairs.join(self._tried, pairs.columns, "left_anti")
        )
        if not n_pairs:
            return
        texts = filter_by_ids(
            self.texts,
            pairs.selectExpr("explode(array(doc_id, other_id)) AS doc_id"),
            2 * n_pairs,
        )
        text_pairs = skew_join(
            skew_join(pairs, texts, "doc_id"),
            texts.toDF("other_id", "other_text"),
            "other_id",
        )
        matches = with_struct_fields(
            text_pairs, self._compare("text", F.make_valid_utf8("other_text"))
        ).filter("is_similar")
        self.roots = find_connected_components(
            spill(matches.select("doc_id", "other_id")).union(self.roots)
        )
        self._tried = self._tried.union(pairs)


def _compute_sketches(texts: pa.Array, likeness: SimilaritySettings) -> Arrays:
    shingles = shingle_texts(texts, likeness.shingle_words)
    units, starts, lengths = shingles.words
    digests = [
        hashlib.blake2b(units[start : start + n], digest_size=16).digest()
        for start, n in zip(starts, lengths)
    ]
    keys = compute_order_minhash(shingles, likeness.n_keys, likeness.shingles_per_key)
    return (
        digests,
        np.diff(shingles.offsets),
        list(keys.view(np.int64)),
        compute_parity_bitmaps(shingles),
    )


def _explode_shingles(lot: pa.RecordBatch, width: int) -> Arrays:
    shingles = shingle_texts(lot["text"], width)
    sizes = np.diff(shingles.offsets)
    return (
        np.repeat(lot["doc_id"].to_numpy(), sizes),
        np.repeat(sizes, sizes),
        shingles.hashes.view(np.int64),
    )


def _compare(texts: pa.Array, others: pa.Array, likeness: SimilaritySettings) -> Arrays:
    width = likeness.shingle_words
    return [
        are_similar(
            shingle_texts(texts, width),
            shingle_texts(others, width),
            likeness.threshold,
        )
    ]
