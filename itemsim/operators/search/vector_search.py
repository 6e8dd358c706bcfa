"""Select a vector search strategy based on the measured sizes of the query set and the catalogue."""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itemsim.functions.vectors import is_nonzero_vector
from itemsim.operators.batches import coalesce_batches
from itemsim.operators.groups import MAX_PUSHDOWN_LIMIT, top_n_per_group, skew_join
from itemsim.operators.search.block import Block, search_block
from itemsim.operators.search.cells import CellIndex
from itemsim.operators.search.ranking import MATCH_SCHEMA, Ranking, best_matches
from itemsim.operators.search.shortlists import ShortlistSearch
from itemsim.scratch import (
    materialise,
    materialise_with_count,
    materialise_with_metrics,
)
from itemsim.session import MAX_BROADCAST_BYTES, task_count

log = logging.getLogger(__name__)

_QUERIES_PER_TASK = 1000, 1_000_000
# Fraction of the broadcast limit allotted to a large catalogue's highest-norm vectors.
_LONGEST_SHARE = 1 / 8
_QUANTILE_ERROR = 0.001
# Skip repartitioning the queries if the largest partition is within this relative tolerance of the target size.
_SPREAD_TOLERANCE = 0.2


@dataclass(frozen=True)
class SearchLimits:
    """Broadcast thresholds for the catalogue and the queries, and the rows per tile side for larger inputs."""

    broadcast_bytes: int = MAX_BROADCAST_BYTES
    broadcast_queries: int = 4096
    tile_rows: int = 262_144


class VectorSearch:
    """Top-k search over a catalogue of valid vectors (id, features) with unique ids.

    Results are (query, rank, item, similarity). The queries are broadcast if there are few enough; otherwise the
    catalogue is, if it fits. When neither fits, the catalogue is partitioned into cells and searched in two passes:
    each query gets a similarity threshold from its most promising cell, then scans only the cells that could beat it.
    Dot products favour high-norm vectors, so these are broadcast and searched first, and the cell search runs only
    for queries whose top k could still include a lower-norm vector. All strategies return the same results.
    Indexes and catalogue broadcasts are cached across calls.
    """

    def __init__(
        self,
        catalogue: DataFrame,
        ranking: Ranking = Ranking(),
        limits: SearchLimits = SearchLimits(),
    ):
        self.spark = catalogue.sparkSession
        self.catalogue = catalogue
        self.ranking = ranking
        self.limits = limits
        self._items = _drop_zero_vectors(catalogue)

    def neighbours(self, queries: DataFrame, recall: float = 1.0) -> DataFrame:
        """Return the top-k neighbours of each query (id, features), excluding the item with the same id.

        A `recall` below 1 uses the cheaper `ShortlistSearch`, which finds roughly that fraction of the exact matches.
        Similarities are always exact, and queries with fewer than k matches fall back to exact search.
        """
        if not 0 < recall <= 1:
            raise ValueError("recall must be above 0 and at most 1")
        queries = self._as_queries(queries).withColumn("banned", F.array("id"))
        return (
            self._search(queries, None)
            if recall == 1
            else self._search_shortlists(queries, recall)
        )

    def challengers(self, queries: DataFrame) -> DataFrame:
        """Like `neighbours`, but for queries (id, features, bar), where `bar` is the minimum similarity."""
        return self._search(
            self._as_queries(queries, F.col("bar")).withColumn("banned", F.array("id")),
            None,
        )

    def best_items(self, queries: DataFrame, excluded: DataFrame) -> DataFrame:
        """Return the exact top-k items per query (id, features), skipping the `excluded` (query id, item id) pairs."""
        excluded = (
            excluded.toDF("id", "item")
            .dropna()
            .selectExpr("BIGINT(id) AS id", "BIGINT(item) AS item")
        )
        return self._search(self._as_queries(queries), excluded)

    def _as_queries(
        self, vectors: DataFrame, threshold: Column | None = None
    ) -> DataFrame:
        floor = F.lit(float(self.ranking.floor))
        return _drop_zero_vectors(
            vectors,
            (floor if threshold is None else F.greatest(floor, threshold)).alias("bar"),
        )

    def _search(self, queries: DataFrame, excluded: DataFrame | None) -> DataFrame:
        # The lower 33 bits of this id are the row number within the partition.
        numbered = queries.withColumn(
            "place", F.monotonically_increasing_id() % 2**33 + 1
        )
        numbered, metrics = materialise_with_metrics(
            numbered, n=F.count("*"), fullest=F.zeroifnull(F.max("place"))
        )
        queries = numbered.drop("place")
        n_queries = metrics["n"]
        n_tasks = query_tasks(self.spark, metrics["n"])
        if self._are_few(n_queries, excluded):
            return self._search_whole(queries, n_queries, excluded)
        is_balanced = math.isclose(
            metrics["fullest"], n_queries / n_tasks, rel_tol=_SPREAD_TOLERANCE
        )
        balanced = (
            queries
            if is_balanced and excluded is None
            else queries.repartition(n_tasks, "id")
        )
        if self._shared_block is not None:
            log.info(
                "searching for %d queries by broadcasting the catalogue", n_queries
            )
            return self._scan_queries(balanced, excluded)
        if self._longest is None:
            return self._search_whole(queries, n_queries, excluded)
        log.info("searching for %d queries among the longest vectors", n_queries)
        return self._search_longest_first(queries, balanced, excluded)

    def _search_longest_first(
        self, queries: DataFrame, balanced: DataFrame, excluded: DataFrame | None
    ) -> DataFrame:
        """Search the highest-norm vectors first. `balanced` holds the same queries, evenly partitioned."""
        is_unresolved = F.col("rank") == 0
        matches, counts = materialise_with_metrics(
            self._longest._scan_queries(balanced, excluded, has_shorter=True),
            n_open=F.count_if(is_unresolved),
        )
        if not counts["n_open"]:
            return matches
        unresolved_ids = matches.filter(is_unresolved).selectExpr("query AS id")
        if 8 * counts["n_open"] <= self.limits.broadcast_bytes * _LONGEST_SHARE:
            unresolved_ids = F.broadcast(unresolved_ids)
        queries = queries.join(unresolved_ids, "id", "left_semi")
        excluded = (
            None
            if excluded is None
            else excluded.join(unresolved_ids, "id", "left_semi")
        )
        return matches.filter(~is_unresolved).unionByName(
            self._search_whole(queries, counts["n_open"], excluded)
        )

    def _search_whole(
        self, queries: DataFrame, n_queries: int, excluded: DataFrame | None
    ) -> DataFrame:
        """Search the full catalogue without broadcasting it."""
        if self._are_few(n_queries, excluded):
            log.info("searching for %d queries by broadcasting them", n_queries)
            return self._scan_items(queries.toArrow())
        log.info("searching for %d queries cell by cell", n_queries)
        if excluded is None:
            return self._search_cells(self._index, queries)
        items = self._useful_items(self._most_excluded_copies(excluded))
        index = CellIndex(*items, self.ranking, self.limits.tile_rows)
        return self._search_cells(index, queries, index.banned_by_shard(excluded))

    def _are_few(self, n_queries: int, excluded: DataFrame | None) -> bool:
        return excluded is None and n_queries <= self.limits.broadcast_queries

    def _search_shortlists(self, queries: DataFrame, recall: float) -> DataFrame:
        (queries, n_queries), (items, n_items) = materialise_with_count(
            queries
        ), self._useful_items(spare_copies=1)
        if not n_queries or not n_items:
            return self._search(queries, None)
        shortlist_search = ShortlistSearch(
            items, n_items, queries, n_queries, self.ranking
        )
        cutoffs = shortlist_search.cutoffs(
            self._scan_items(shortlist_search.trial_queries), recall
        )
        matches = materialise(shortlist_search.search(cutoffs, self.limits.tile_rows))
        complete_ids = matches.filter(F.col("rank") == self.ranking.k).select("query")
        incomplete = materialise(
            queries.join(complete_ids.toDF("id"), "id", "left_anti")
        )
        return (
            matches
            if incomplete.isEmpty()
            else matches.join(complete_ids, "query", "left_semi").union(
                self._search(incomplete, None)
            )
        )

    @cached_property
    def _size(self) -> tuple[int, int]:
        """The number of items and their estimated size in bytes as a `Block`."""
        return self._items.selectExpr(
            "count(*)", "coalesce(sum(40 + 12 * size(features)), 0)"
        ).first()

    @cached_property
    def _longest(self) -> "VectorSearch | None":
        """A search over the highest-norm vectors, or None for cosine ranking or if too few can be broadcast."""
        n_items, n_bytes = self._size
        n_top_items = int(
            n_items * self.limits.broadcast_bytes * _LONGEST_SHARE / max(n_bytes, 1)
        )
        if self.ranking.cosine or n_top_items <= self.ranking.k:
            return None
        squared_norm = F.expr(
            "aggregate(features, 0D, (total, x) -> total + DOUBLE(x) * x)"
        )
        # Pre-filter at a quantile safely below the top-n cutoff; otherwise every task would send its own top n.
        items = self._items.withColumn("square", squared_norm)
        (cutoff,) = items.approxQuantile(
            "square", [1 - n_top_items / n_items - 2 * _QUANTILE_ERROR], _QUANTILE_ERROR
        )
        top_items = (
            items.filter(F.col("square") >= cutoff)
            .orderBy(F.desc("square"), "id")
            .limit(n_top_items)
        )
        return VectorSearch(
            materialise(top_items.drop("square")), self.ranking, self.limits
        )

    @cached_property
    def _shared_block(self) -> Broadcast | None:
        """The catalogue indexed once and broadcast, or None if it exceeds the broadcast limit.

        The block is pickled with its code, which may not be installed on the executors.
        """
        _, n_bytes = self._size
        if n_bytes > self.limits.broadcast_bytes:
            return None
        block = Block(self._items.toArrow(), self.ranking) if n_bytes else None
        return self.spark.sparkContext.broadcast(cloudpickle.dumps(block))

    @cached_property
    def _index(self) -> CellIndex:
        return CellIndex(
            *self._useful_items(spare_copies=1), self.ranking, self.limits.tile_rows
        )

    def _scan_queries(
        self, queries: DataFrame, excluded: DataFrame | None, has_shorter: bool = False
    ) -> DataFrame:
        """Score each query partition against the broadcast catalogue; the results need no merging."""
        broadcast_block = self._shared_block

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if (block := cloudpickle.loads(broadcast_block.value)) is not None:
                yield from block.matches(batches, has_shorter)

        if excluded is not None:
            # Keep only exclusions of catalogue items, so the broadcast limit also bounds each query's exclusion set.
            relevant = excluded.join(
                F.broadcast(self._items.selectExpr("id AS item")), "item", "left_semi"
            )
            queries = queries.join(
                relevant.groupBy("id").agg(F.collect_set("item").alias("banned")),
                "id",
                "left",
            )
        return queries.mapInArrow(scan, MATCH_SCHEMA)

    def _scan_items(self, query_table: pa.Table) -> DataFrame:
        """Score each catalogue partition against the broadcast queries and merge the partial top-k results."""
        queries = self.spark.sparkContext.broadcast(
            query_table.combine_chunks().to_batches()
        )
        ranking = self.ranking
        tile_rows = self.limits.tile_rows

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in coalesce_batches(batches, tile_rows):
                yield from search_block(queries.value, block, ranking)

        return best_matches(self._items.mapInArrow(scan, MATCH_SCHEMA), ranking)

    def _search_cells(
        self, index: CellIndex, queries: DataFrame, excluded: DataFrame | None = None
    ) -> DataFrame:
        first_pass = index.route_onward(index.route_home(queries), excluded)
        second_pass = index.scan(
            first_pass.filter("shard = 0").select(*queries.columns, "cells"), excluded
        )
        # A result can skip the merge only if no other result has the same query id.
        has_unique_ids = (
            first_pass.filter("shard = 0")
            .groupBy("id")
            .count()
            .filter("count > 1")
            .isEmpty()
        )
        is_final = F.expr("n_shards = 1 AND size(cells) = 0") & F.lit(has_unique_ids)
        final, partial = (
            results.selectExpr("*", "posexplode(items) AS (place, item)").selectExpr(
                "id AS query",
                "place + 1 AS rank",
                "item",
                "similarities[place] AS similarity",
            )
            for results in (first_pass.filter(is_final), first_pass.filter(~is_final))
        )
        # Per-tile results are already limited to k. Ranking them before the shuffle would only add a sort and its keys.
        return final.unionByName(
            best_matches(
                partial.unionByName(second_pass).repartition("query"), self.ranking
            )
        )

    def _useful_items(self, spare_copies: int) -> tuple[DataFrame, int]:
        """Prune duplicate vectors that tie-breaking excludes from any top k; return the remaining items and count."""
        items = self._items
        max_copies = self.ranking.k + spare_copies
        if max_copies <= MAX_PUSHDOWN_LIMIT:
            items = top_n_per_group(
                items, [F.xxhash64("features"), "features"], ["id"], max_copies
            ).drop("rank")
        return materialise_with_count(items)

    def _most_excluded_copies(self, excluded: DataFrame) -> int:
        """Return the maximum number of identical vectors excluded for any single query."""
        vectors = skew_join(
            excluded.distinct(), self._items.withColumnRenamed("id", "item"), "item"
        )
        return (
            vectors.groupBy("id", F.xxhash64("features"))
            .count()
            .agg(F.max("count"))
            .first()[0]
            or 0
        )


def neighbours(
    vectors: DataFrame, ranking: Ranking = Ranking(), recall: float = 1.0
) -> DataFrame:
    """Return each vector's top-k neighbours among the other vectors, as (query, rank, item, similarity)."""
    return VectorSearch(vectors, ranking).neighbours(vectors, recall)


def query_tasks(spark: SparkSession, n_queries: int) -> int:
    """Return the number of tasks for scoring `n_queries` queries against a broadcast catalogue."""
    return task_count(spark, n_queries, *_QUERIES_PER_TASK)


def _drop_zero_vectors(vectors: DataFrame, *extra_cols: Column) -> DataFrame:
    """Drop zero vectors, which never score above the similarity floor as either a query or an item."""
    return vectors.filter(is_nonzero_vector("features")).select(
        F.col("id").cast("bigint"), "features", *extra_cols
    )
