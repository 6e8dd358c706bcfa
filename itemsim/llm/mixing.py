"""Mix sources to target weights in fixed-size blocks of words, using only Spark expressions.

Each source's documents are concatenated in a seeded order, once per epoch, and this stream is split into blocks.
Apportionment gives each source a whole number of blocks per shard, read from the start of its stream. As a result,
the seed determines which blocks are selected, no document repeats until all others in its source have been used, and
at most one document per source is truncated.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from itemsim.llm.apportionment import compute_shard_quotas, with_target_sizes
from itemsim.llm.frames import WHITE_SPACE, deduplicate_by_doc_id, sanitise_text
from itemsim.operators.groups import skew_join
from itemsim.scratch import materialise_with_metrics, spill

# Each source's prefix sum is computed in range buckets, keyed by this many leading bits of the document hash.
_RANGE_BUCKET_BITS = 12


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of `share` times the corpus word count, using each document at most `max_epochs` times."""

    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 64
    shard_blocks: int = 1 << 18
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not self.share > 0
            or min(self.max_epochs, self.block_words, self.shard_blocks) < 1
        ):
            raise ValueError("all settings but the seed must be positive")


class MixPlan(NamedTuple):
    """An assignment of document segments to shards.

    `documents` has (doc_id, source, size, source_size, target), where `target` is the source's target size.
    `segments` has (shard, doc_id, epoch, first_word, n_words, is_whole). Word offsets are zero-based.
    """

    documents: DataFrame
    segments: DataFrame

    def usage(self) -> DataFrame:
        """Return the documents with `taken`, the number of words each contributes to the mix, including repeats."""
        words_used = self.segments.groupBy("doc_id").agg(
            F.sum("n_words").alias("taken")
        )
        return self.documents.join(words_used, "doc_id", "left").fillna(0, ["taken"])


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return (source, weight), assigning `weights` round-robin to the sources in code point order, nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return (
        docs.select("source")
        .distinct()
        .withColumn("weight", F.lit(list(weights))[source_index % len(weights)])
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> MixPlan:
    """Plan a mix of documents by their `source` column, given `weights` (source, weight). Sizes are word counts.

    Each source's contribution is within about one block of its target. Null is treated as a regular source. A source
    without a positive, finite weight contributes nothing, and one with several weights uses the largest. Null and
    empty texts have size 0 and appear in no segment. Rows are deduplicated first, see `deduplicate_by_doc_id`.
    """
    word_count = F.regexp_count(
        sanitise_text("text"), F.lit(f"[^{WHITE_SPACE}]+")
    ).cast("bigint")
    doc_sizes = spill(
        deduplicate_by_doc_id(docs.select("doc_id", "source", "text")).select(
            "doc_id", "source", word_count.alias("size")
        )
    )
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.col("weight").cast("double")
    source_weights = (
        weights.filter(weight < math.inf)
        .groupBy("source")
        .agg(F.max(weight).alias("weight"))
    )
    source_no = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    weighted = skew_join(source_sizes, source_weights, "source", "left").withColumns(
        {"source_no": source_no, "weight": F.greatest("weight", F.lit(0.0))}
    )
    sources, metrics = materialise_with_metrics(
        with_target_sizes(weighted, settings.share, settings.max_epochs),
        words=F.zeroifnull(F.sum("target")),
    )
    n_blocks = round(metrics["words"] / settings.block_words)
    documents = skew_join(doc_sizes, sources, "source").select(
        "doc_id", "source", "size", "source_size", "target"
    )
    return MixPlan(
        documents,
        _build_segments(
            _with_source_offsets(doc_sizes, settings.seed), sources, n_blocks, settings
        ),
    )


def build_mixed_texts(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return (shard, doc_id, epoch, first_word, n_words, source, text), with one row per segment of the plan.

    Whole documents keep their original text. Partial segments hold their words, each with its trailing whitespace.
    """
    words = F.regexp_extract_all(
        sanitise_text("text"), F.lit(f"[^{WHITE_SPACE}]+[{WHITE_SPACE}]*"), 0
    )
    partial_text = F.array_join(
        F.slice(
            words, F.col("first_word").cast("int") + 1, F.col("n_words").cast("int")
        ),
        "",
    )
    joined = plan.segments.join(
        deduplicate_by_doc_id(docs.select("doc_id", "source", "text")), "doc_id"
    )
    text = F.when(F.col("is_whole"), F.col("text")).otherwise(partial_text)
    return joined.select(
        "shard",
        "doc_id",
        "epoch",
        "first_word",
        "n_words",
        "source",
        text.alias("text"),
    )


def _with_source_offsets(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Add each document's word `offset` in its source's seeded order, avoiding a window over an entire source."""
    hashed = doc_sizes.filter("size > 0").withColumn(
        "draw", F.xxhash64("doc_id", F.lit(seed))
    )
    hashed = hashed.withColumn("stretch", F.shiftright("draw", 64 - _RANGE_BUCKET_BITS))
    bucket_sizes = hashed.groupBy("source", "stretch").agg(F.sum("size").alias("size"))
    bucket_offset = F.sum("size").over(
        Window.partitionBy("source").orderBy("stretch")
    ) - F.col("size")
    local_offset = F.sum("size").over(
        Window.partitionBy("source", "stretch").orderBy("draw", "doc_id")
    ) - F.col("size")
    joined = skew_join(
        hashed,
        bucket_sizes.select("source", "stretch", bucket_offset.alias("before")),
        ["source", "stretch"],
    )
    return joined.select(
        "doc_id", "source", "size", (F.col("before") + local_offset).alias("offset")
    )


def _build_segments(
    doc_offsets: DataFrame, sources: DataFrame, n_blocks: int, settings: MixSettings
) -> DataFrame:
    """Intersect documents with shard quotas in each stream, using a range join with bins about one quota wide."""
    block_size = settings.block_words
    n_shards = n_blocks // settings.shard_blocks + 1
    sources = sources.withColumn(
        "cell_words", F.ceil(F.col("target") / n_shards) + block_size
    )
    shard_ranges = (
        compute_shard_quotas(sources, n_blocks, settings.shard_blocks)
        .join(sources, "source_no")
        .selectExpr(
            "source_no",
            "shard",
            f"first_block * {block_size} AS run_start",
            f"end_block * {block_size} AS run_end",
            f"explode(sequence(first_block * {block_size} div cell_words, (end_block * {block_size} - 1) div cell_words)) AS cell",
        )
    )
    doc_ranges = (
        skew_join(doc_offsets, sources, "source")
        .withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.lit(settings.max_epochs - 1)))
        )
        .withColumn("start", F.col("epoch") * F.col("source_size") + F.col("offset"))
        .withColumn(
            "cell",
            F.expr(
                "explode(sequence(start div cell_words, (start + size - 1) div cell_words))"
            ),
        )
    )
    overlaps = skew_join(doc_ranges, shard_ranges, ["source_no", "cell"]).withColumns(
        {
            "low": F.greatest("start", "run_start"),
            "high": F.least(F.col("start") + F.col("size"), "run_end"),
        }
    )
    return overlaps.filter("low < high AND low div cell_words = cell").selectExpr(
        "shard",
        "doc_id",
        "epoch",
        "low - start AS first_word",
        "high - low AS n_words",
        "high - low = size AS is_whole",
    )
