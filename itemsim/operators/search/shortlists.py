"""Approximate search: cluster queries by direction and shortlist the highest-scoring items for each centroid.

Shortlist size is calibrated once against the exact results for a sample of trial queries. All samples are selected by
hash and bounded in size, so the result depends only on the input vectors.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemsim.operators.search.cells import (
    MAX_CELLS,
    Cells,
    draw_sample,
    with_computed_columns,
)
from itemsim.operators.search.cones import (
    SAMPLE_PER_CELL,
    to_feature_matrix,
    spherical_kmeans,
    nearest_axes,
    to_polar,
)
from itemsim.operators.search.ranking import Ranking, best_matches

TRIAL_QUERIES = 512
SAMPLE_ITEMS = 65_536


class ShortlistSearch:
    """Approximate top-k search over items (id, features) for queries (id, features, banned, bar).

    Requires at least one item and one query, and all vectors must be non-zero.
    """

    def __init__(
        self,
        items: DataFrame,
        n_items: int,
        queries: DataFrame,
        n_queries: int,
        ranking: Ranking,
    ):
        self._items = items
        self._n_items = n_items
        self._queries = queries
        self._ranking = ranking
        n_cells = min(math.isqrt(n_queries), MAX_CELLS)
        sample = draw_sample(
            queries, n_queries, n_cells * SAMPLE_PER_CELL + TRIAL_QUERIES
        )
        self._axes = spherical_kmeans(
            to_polar(to_feature_matrix(sample[: n_cells * SAMPLE_PER_CELL]))[0], n_cells
        )
        self.trial_queries = sample[-TRIAL_QUERIES:].sort_by("id")

    def cutoffs(self, exact_matches: DataFrame, target_recall: float) -> np.ndarray:
        """Return each cell's minimum shortlist score, calibrated to reach `target_recall` on the trial queries."""
        matches = self._items.join(
            F.broadcast(exact_matches.selectExpr("query", "item AS id")), "id"
        ).toArrow()
        if not matches.num_rows:
            return np.zeros(len(self._axes))
        cells = _assign_to_axes(self.trial_queries, self._axes)[
            np.searchsorted(self.trial_queries["id"], matches["query"])
        ]
        match_vectors = _to_item_matrix(matches, self._ranking.cosine)
        sample = _to_item_matrix(
            draw_sample(self._items, self._n_items, SAMPLE_ITEMS), self._ranking.cosine
        )

        def sort_neg_scores(cell: int) -> np.ndarray:
            return np.sort(-(sample @ self._axes[cell]))

        ranks = [
            np.searchsorted(
                sort_neg_scores(c), -(match_vectors[cells == c] @ self._axes[c])
            )
            for c in set(cells)
        ]
        cutoff_rank = min(
            np.quantile(np.concatenate(ranks), target_recall, method="higher"),
            len(sample) - 1,
        )
        cutoffs = -np.array(
            [sort_neg_scores(c)[cutoff_rank] for c in range(len(self._axes))]
        )
        return cutoffs - 1e-9 * np.abs(cutoffs)

    def search(self, cutoffs: np.ndarray, tile_rows: int) -> DataFrame:
        """Return each query's top-k matches from its cell's shortlist."""
        axes, cosine = self._axes, self._ranking.cosine

        def assign_items(items: pa.RecordBatch) -> dict:
            rows, cells = np.nonzero(_to_item_matrix(items, cosine) @ axes.T >= cutoffs)
            return {
                "cells": pa.ListArray.from_arrays(
                    np.searchsorted(rows, np.arange(len(items) + 1)), cells
                )
            }

        def route_batch(queries: pa.RecordBatch) -> dict:
            return {
                "cells": pa.ListArray.from_arrays(
                    np.arange(len(queries) + 1), _assign_to_axes(queries, axes)
                )
            }

        members = with_computed_columns(
            self._items, "cells ARRAY<BIGINT>", assign_items
        ).withColumn("cell", F.explode("cells"))
        cells, sizes = map(
            np.asarray,
            members.groupBy("cell").count().toArrow().sort_by("cell").columns,
        )
        index = Cells(members, cells, sizes, self._ranking, tile_rows)
        return best_matches(
            index.scan(
                with_computed_columns(
                    self._queries, "cells ARRAY<BIGINT>", route_batch
                ),
                None,
            ),
            self._ranking,
        )


def _assign_to_axes(queries: pa.Table | pa.RecordBatch, axes: np.ndarray) -> np.ndarray:
    return nearest_axes(to_polar(to_feature_matrix(queries))[0], axes)


def _to_item_matrix(items: pa.Table | pa.RecordBatch, cosine: bool) -> np.ndarray:
    return to_polar(to_feature_matrix(items))[0] if cosine else to_feature_matrix(items)
