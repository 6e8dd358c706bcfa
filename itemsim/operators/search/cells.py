"""Search over a catalogue that is too large to broadcast, partitioned into cells by vector direction and norm.

Each cell has a bounding cone, which gives an upper bound on any query's similarity to its vectors. Queries are
shuffled only to the cells that could contain a match. Only the cones, at most `MAX_CELLS`, are broadcast.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from itemsim.operators.groups import skew_join
from itemsim.operators.search.block import MATCH_TYPES, search_block
from itemsim.operators.search.cones import (
    SAMPLE_PER_CELL,
    Cones,
    Grid,
    Planes,
    to_feature_matrix,
    to_polar,
    steps,
)
from itemsim.operators.search.ranking import MATCH_SCHEMA, Ranking
from itemsim.scratch import materialise
from itemsim.session import task_count

MAX_CELLS = 4096

_MIN_SAMPLE = 4096
_QUERY_BATCH_SIZE = 2048
_MAX_TASKS = 1 << 16


class Cells:
    """Vectors (id, features, cell) partitioned into cells, given the cell ids in ascending order and their sizes.

    Cells with more than `tile_rows` vectors are split into shards.
    """

    def __init__(
        self,
        members: DataFrame,
        cells: np.ndarray,
        sizes: np.ndarray,
        ranking: Ranking,
        tile_rows: int,
    ):
        self.spark = members.sparkSession
        self.ranking = ranking
        self.tile_rows = tile_rows
        self.members = members
        self.cells = cells
        self.n_shards = _count_parts(sizes, tile_rows)

    def banned_by_shard(self, exclusions: DataFrame) -> DataFrame:
        """Aggregate excluded (id, item) pairs into one `banned` set per query and shard, bounded by the shard size."""
        shards = self._sharded(self._per_cell(self.cells, n_shards=self.n_shards))
        joined = skew_join(
            exclusions, shards.selectExpr("id AS item", "cell", "shard"), "item"
        )
        return materialise(
            joined.groupBy("id", "cell", "shard").agg(
                F.collect_set("item").alias("banned")
            )
        )

    def scan(
        self, routed_queries: DataFrame, exclusions: DataFrame | None
    ) -> DataFrame:
        """Return the top-k matches for each query in every shard of the cells it is routed to."""
        ranking = self.ranking

        def search_tile(queries: pa.Table, block: pa.Table) -> pa.Table:
            batches = queries.combine_chunks().to_batches()
            return pa.Table.from_batches(
                search_block(batches, block, ranking) if batches else [], MATCH_TYPES
            )

        return self._tiles(routed_queries, exclusions).applyInArrow(
            search_tile, MATCH_SCHEMA
        )

    def _tiles(
        self, routed_queries: DataFrame, exclusions: DataFrame | None, *extras: str
    ) -> PandasCogroupedOps:
        """Cogroup the routed queries with the items they search, keeping the extra query columns in `extras`.

        A cell's queries are hashed into buckets (`lane`). Each (shard, lane) pair is a tile, the unit of work for a
        task. This limits a task to about `tile_rows` items and queries, regardless of skew in cell size or query load.
        """
        probes = routed_queries.withColumn("cell", F.explode("cells")).drop("cells")
        cells, n_probes = map(
            np.asarray, probes.groupBy("cell").count().toArrow().columns
        )
        n_shards = self.n_shards[np.searchsorted(self.cells, cells)]
        n_shard_probes = int((n_probes * n_shards).sum())
        # Tile costs vary, so target two tiles per task to balance the load.
        target_tiles = 2 * task_count(
            self.spark, n_shard_probes, self.tile_rows // 8 + 1, 2 * self.tile_rows
        )
        n_lanes = _count_parts(n_probes, n_shard_probes // target_tiles + 1)
        n_tiles = n_shards * n_lanes
        tiling = self._per_cell(
            cells,
            n_shards=n_shards,
            n_lanes=n_lanes,
            first_tile=n_tiles.cumsum() - n_tiles,
        )

        items = self._sharded(tiling).selectExpr(
            "*", "explode(sequence(0, n_lanes - 1)) AS lane"
        )
        probes = probes.join(tiling, "cell").selectExpr(
            "*",
            "pmod(xxhash64(id), n_lanes) AS lane",
            "explode(sequence(0, n_shards - 1)) AS shard",
        )
        if exclusions is not None:
            probes = probes.drop("banned").join(
                exclusions, ["id", "cell", "shard"], "left"
            )
        tile_id = "INT(first_tile + shard * n_lanes + lane) AS tile"
        n_tasks = int(np.clip(n_tiles.sum(), 1, min(4 * target_tiles, _MAX_TASKS)))
        probes = probes.selectExpr(
            tile_id, "id", "features", "banned", "bar", *extras
        ).repartitionById(n_tasks, "tile")
        items = items.selectExpr(tile_id, "id", "features").repartitionById(
            n_tasks, "tile"
        )
        return probes.groupBy("tile").cogroup(items.groupBy("tile"))

    def _per_cell(self, cells: np.ndarray, **columns: np.ndarray) -> DataFrame:
        return F.broadcast(
            self.spark.createDataFrame(pa.table({"cell": cells, **columns}))
        )

    def _sharded(self, cell_metadata: DataFrame) -> DataFrame:
        return self.members.join(cell_metadata, "cell").withColumn(
            "shard", F.pmod(F.xxhash64("id"), "n_shards")
        )


class CellIndex(Cells):
    """Index that assigns each of a catalogue's `size` non-zero vectors (id, features) to one cell."""

    def __init__(
        self, catalogue: DataFrame, size: int, ranking: Ranking, tile_rows: int
    ):
        n_cells = min(2 * size // tile_rows + 1, MAX_CELLS)
        sample = draw_sample(
            catalogue, size, max(n_cells * SAMPLE_PER_CELL, _MIN_SAMPLE)
        )
        grid = Grid(*to_polar(to_feature_matrix(sample), ranking.cosine), n_cells)

        def assign_cells(vectors: pa.RecordBatch) -> dict:
            directions, norms = to_polar(to_feature_matrix(vectors), ranking.cosine)
            cells, cosines = grid.assign(directions, norms)
            return {"cell": cells, "cosine": cosines, "length": norms}

        members = with_computed_columns(
            catalogue, "cell BIGINT, cosine DOUBLE, length DOUBLE", assign_cells
        )
        cell_stats = members.groupBy("cell").agg(
            F.count("*"), F.min("cosine"), F.max("length")
        )
        cells, sizes, min_cosines, max_norms = map(
            np.asarray, cell_stats.toArrow().sort_by("cell").columns
        )
        super().__init__(members, cells, sizes, ranking, tile_rows)
        self.cones = Cones.around(grid.axes[cells], min_cosines, max_norms)

    def route_home(self, queries: DataFrame) -> DataFrame:
        """Add a `cells` array column containing only each query's primary (most promising) cell."""
        cells, cones = self.cells, self.cones

        def route_batch(batch: pa.RecordBatch) -> dict:
            primary_cells = cells[
                cones.most_promising(to_polar(to_feature_matrix(batch))[0])
            ]
            return {
                "cells": pa.ListArray.from_arrays(
                    np.arange(len(primary_cells) + 1), primary_cells
                )
            }

        return with_computed_columns(queries, "cells ARRAY<BIGINT>", route_batch)

    def route_onward(self, df: DataFrame, exclusions: DataFrame | None) -> DataFrame:
        """Search each routed query's primary cell and, in the same task, find the other `cells` that can't be pruned.

        Returns one row per query for each `shard` of the primary cell's `n_shards`, with the `items` and
        `similarities` of its top-k matches in that shard. If there are k matches, the threshold `bar` is raised to
        the k-th similarity.
        """
        cells = self.cells
        cones = self.cones
        ranking = self.ranking
        schema = StructType.fromDDL(
            f"id BIGINT, features {dict(df.dtypes)['features']}, banned ARRAY<BIGINT>, bar DOUBLE, shard BIGINT,"
            " n_shards BIGINT, items ARRAY<BIGINT>, similarities ARRAY<DOUBLE>, cells ARRAY<BIGINT>"
        )
        arrow_schema = to_arrow_schema(schema)

        def route_batch(batch: pa.Table) -> pa.ListArray:
            directions, norms = to_polar(to_feature_matrix(batch), ranking.cosine)
            thresholds = (np.asarray(batch["bar"]) - ranking.tie_width) / norms
            is_candidate = (
                cones.ceilings(directions).T * cones.reach >= thresholds[:, None]
            )
            if ranking.cosine:
                # Cosine search has no norm bands, so every vector is in the cell of its nearest axis.
                is_candidate &= (
                    Planes(cones.axes, cones.axes).ceilings(directions).T
                    >= thresholds[:, None]
                )
            return _to_list_array(
                cells, is_candidate & (cells != np.asarray(batch["cell"])[:, None])
            )

        def search_tile(queries: pa.Table, block: pa.Table) -> pa.Table:
            if not queries.num_rows:
                return arrow_schema.empty_table()
            results = _with_block_neighbours(queries, block, ranking)
            remaining_cells = pa.chunked_array(
                map(route_batch, steps(results, _QUERY_BATCH_SIZE))
            )
            return (
                results.append_column("cells", remaining_cells)
                .select(arrow_schema.names)
                .cast(arrow_schema)
            )

        return materialise(
            self._tiles(df, exclusions, "cell", "shard", "n_shards").applyInArrow(
                search_tile, schema
            )
        )


def _with_block_neighbours(
    queries: pa.Table, block: pa.Table, ranking: Ranking
) -> pa.Table:
    """Add each query's top-k `items` and `similarities` in the block, and raise `bar` to the k-th similarity if any."""
    shape = queries.num_rows, ranking.k
    items = np.zeros(shape, np.int64)
    similarities = np.zeros(shape)
    is_filled = np.zeros(shape, bool)
    indexed_queries = queries.drop_columns("id").append_column(
        "id", [np.arange(queries.num_rows)]
    )
    for matches in search_block(
        indexed_queries.combine_chunks().to_batches(), block, ranking
    ):
        idx = np.asarray(matches["query"]), np.asarray(matches["rank"]) - 1
        items[idx], similarities[idx], is_filled[idx] = (
            matches["item"],
            matches["similarity"],
            True,
        )
    return (
        queries.drop_columns("bar")
        .append_column(
            "bar", [np.where(is_filled[:, -1], similarities[:, -1], queries["bar"])]
        )
        .append_column("items", _to_list_array(items, is_filled))
        .append_column("similarities", _to_list_array(similarities, is_filled))
    )


def _to_list_array(values: np.ndarray, mask: np.ndarray) -> pa.ListArray:
    """Build a list array containing the values selected by each row of `mask`."""
    offsets = np.r_[0, mask.sum(axis=1).cumsum()]
    return pa.ListArray.from_arrays(offsets, np.broadcast_to(values, mask.shape)[mask])


def draw_sample(vectors: DataFrame, size: int, n: int) -> pa.Table:
    """Sample at most `n` of `size` vectors, selected and ordered by id hash. Samples only guide the search."""
    return (
        vectors.where(F.hash("id") % (size // (4 * n) + 1) == 0)
        .orderBy(F.xxhash64("id"))
        .limit(n)
        .toArrow()
    )


def _count_parts(sizes: np.ndarray, part_size: int) -> np.ndarray:
    return (sizes + part_size - 1) // part_size


def with_computed_columns(
    df: DataFrame, added_schema: str, compute: Callable[[pa.RecordBatch], dict]
) -> DataFrame:
    """Append the columns that `compute` returns for each Arrow batch, and checkpoint the result."""

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in steps(batch, _QUERY_BATCH_SIZE):
                yield pa.record_batch(
                    dict(zip(chunk.schema.names, chunk.columns)) | compute(chunk)
                )

    return materialise(
        df.mapInArrow(append_columns, f"{df.schema.toDDL()}, {added_schema}")
    )
