"""Task-local top-k similarity search for batches of queries against one bounded block of vectors.

Single-precision matrix products select a few candidates per query from each strip (a contiguous chunk of the block).
Strips whose cone or plane bound is below the query's threshold are pruned. The candidates are then reranked in double
precision.
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from itemsim.operators.search.cones import (
    SAMPLE_PER_CELL,
    Cones,
    Grid,
    Planes,
    to_feature_matrix,
    spherical_kmeans,
    nearest_axes,
    to_polar,
    rounding_tolerance,
    rowwise_dot,
    steps,
)
from itemsim.operators.search.ranking import Ranking

MATCH_TYPES = pa.schema(
    {
        "query": pa.int64(),
        "rank": pa.int32(),
        "item": pa.int64(),
        "similarity": pa.float64(),
    }
)

_MIN_CELL_ITEMS = 1024
# Cosine search can't prune by norm, so it needs narrower cones.
_MIN_COSINE_CELL_ITEMS = 32
_STRIP_ITEMS = 256
_QUERIES_PER_SCREEN = 10_000
# Computing the planes for one pivot costs as much as scoring the whole block for one query.
_QUERIES_PER_PIVOT = 32
# Maximum (query, strip) pairs per batch. A batch stores a few values for each pair.
_MAX_CEILINGS = 1 << 22
_MAX_CANDIDATES = 1 << 20
# Maximum number of vectors upcast to double precision at a time.
_VECTORS_PER_SLICE = 8192
# Rounding error can't push a dot product above the product of the norms by more than this factor.
_LENGTH_SLACK = 1 + 1e-9


def search_block(
    queries: Iterable[pa.RecordBatch], items: pa.Table, ranking: Ranking
) -> Iterator[pa.RecordBatch]:
    """Index `items` and run `Block.matches`, or return an empty iterator if there are no items."""
    return Block(items, ranking).matches(queries) if items.num_rows else iter(())


class _Matches(NamedTuple):
    """Matches as parallel arrays, identified by query row (`rows`) and item position in the block (`places`)."""

    rows: np.ndarray
    places: np.ndarray
    ranks: np.ndarray
    similarities: np.ndarray


class Block:
    """Index of non-zero items (id, features), sorted by cell, norm and angle and split into cone-bounded strips."""

    def __init__(self, items: pa.Table, ranking: Ranking):
        ids = np.asarray(items["id"])
        vectors = to_feature_matrix(items, dtype=None)
        slices = steps(np.arange(len(ids)), _VECTORS_PER_SLICE)

        def normalise_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            return to_polar(vectors[rows].astype(float), ranking.cosine)

        min_cell_size = _MIN_COSINE_CELL_ITEMS if ranking.cosine else _MIN_CELL_ITEMS
        n_cells = min(2 * math.isqrt(len(ids)), len(ids) // min_cell_size + 1)
        sample_rows = np.random.default_rng(0).permutation(len(ids))[
            : n_cells * SAMPLE_PER_CELL
        ]
        grid = Grid(*normalise_rows(sample_rows), n_cells)
        assignments = (
            (*grid.assign(directions, norms), norms)
            for directions, norms in map(normalise_rows, slices)
        )
        cells, cosines, norms = map(np.concatenate, zip(*assignments))
        order = np.lexsort((ids, -cosines, -norms, cells))
        cells, cosines, norms = cells[order], cosines[order], norms[order]
        starts = np.flatnonzero(_run_positions(cells[:, None]) % _STRIP_ITEMS == 0)

        self.ranking = ranking
        self.least_length = norms.min()
        self.ids = ids[order]
        self.vectors = vectors[order]
        self.id_order = np.argsort(self.ids)
        self.sorted_ids = np.sort(ids)
        self.earlier_copies = _run_positions(self.vectors)
        self.bounds = np.r_[starts, len(ids)]
        self.cones = Cones.around(
            grid.axes[cells[starts]],
            np.minimum.reduceat(cosines, starts),
            norms[starts],
        )
        # Scale each vector by the maximum norm in its strip so that it fits in single precision.
        relative_norms = norms / np.repeat(self.cones.reach, np.diff(self.bounds))
        self.scaled = np.empty(vectors.shape, np.float32)
        for positions in slices:
            self.scaled[positions] = (
                normalise_rows(order[positions])[0] * relative_norms[positions, None]
            )

    def matches(
        self, queries: Iterable[pa.RecordBatch], has_shorter: bool = False
    ) -> Iterator[pa.RecordBatch]:
        """Yield the top-k matches for non-zero queries (id, features, banned, bar).

        Each query excludes the item ids in `banned` and items that rank below its threshold, `bar`. Set `has_shorter`
        if there are more items outside the block, all with norms no greater than the block's minimum. A query whose
        top k could include one of them then gets a single sentinel row with rank 0 instead of its matches.
        """
        for batch in (
            batch for input_batch in queries for batch in self._screenfuls(input_batch)
        ):
            matches = _BatchSearch(self, batch).run()
            if has_shorter:
                is_unresolved = self._within_reach_of_shorter(batch, matches)
                matches = _Matches(
                    *[column[~is_unresolved[matches.rows]] for column in matches]
                )
                ids = batch["id"].filter(is_unresolved)
                n = is_unresolved.sum()
                yield pa.record_batch(
                    [ids, np.zeros(n, np.int32), pa.nulls(n), pa.nulls(n)],
                    schema=MATCH_TYPES,
                )
            columns = [
                batch["id"].take(matches.rows),
                matches.ranks,
                self.ids[matches.places],
                matches.similarities,
            ]
            yield pa.record_batch(columns, schema=MATCH_TYPES)

    def locate(self, id_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the row in `id_lists` and the block position of each id found in the block, sorted by position."""
        ids = np.asarray(pc.list_flatten(id_lists))
        rows = np.repeat(
            np.arange(len(id_lists)), pc.list_value_length(id_lists).fill_null(0)
        )
        positions = self.id_order[np.searchsorted(self.sorted_ids, ids) % len(self.ids)]
        found_idx = np.flatnonzero(self.ids[positions] == ids)
        found_idx = found_idx[np.argsort(positions[found_idx])]
        return rows[found_idx], positions[found_idx]

    def _screenfuls(self, queries: pa.RecordBatch) -> Iterable[pa.RecordBatch]:
        """Split queries into batches. For cosine search, cluster them so that a few pivots represent each batch."""
        batch_size = min(_QUERIES_PER_SCREEN, _MAX_CEILINGS // len(self.bounds) + 1)
        batches = steps(queries, batch_size)
        if not self.ranking.cosine or len(batches) < 2:
            return batches
        axes = _select_pivots(
            to_polar(to_feature_matrix(queries[:: len(batches)]))[0], len(batches)
        )
        cluster_ids = np.concatenate(
            [
                nearest_axes(to_polar(to_feature_matrix(batch))[0], axes)
                for batch in batches
            ]
        )
        return map(queries.take, steps(np.argsort(cluster_ids), batch_size))

    def _within_reach_of_shorter(
        self, queries: pa.RecordBatch, matches: _Matches
    ) -> np.ndarray:
        """Flag queries for which an item with the block's minimum norm could reach the threshold or k-th match."""
        thresholds = np.asarray(queries["bar"]).copy()
        is_kth = matches.ranks == self.ranking.k
        thresholds[matches.rows[is_kth]] = matches.similarities[is_kth]
        norms = to_polar(to_feature_matrix(queries), self.ranking.cosine)[1]
        return (
            norms * self.least_length * _LENGTH_SLACK + self.ranking.tie_width
            >= thresholds
        )


class _BatchSearch:
    """Search state for one batch of queries. Scores are similarities divided by the query norm.

    For each query, `leaders` holds lower bounds on the top k scores so far. Their minimum, `bar`, is the pruning
    threshold.
    """

    def __init__(self, block: Block, queries: pa.RecordBatch):
        self.block, self.k = block, block.ranking.k
        self.vectors = to_feature_matrix(queries)
        directions, norms = to_polar(self.vectors, block.ranking.cosine)
        self.directions = directions.astype(np.float32)
        self.slack = rounding_tolerance(directions.shape[1])
        self.least_wanted = np.asarray(queries["bar"])
        self.tie_widths = block.ranking.tie_width / norms
        self.bar = self.least_wanted / norms - self.tie_widths
        self.leaders = np.repeat(self.bar[:, None], self.k, axis=1)
        self.banned_rows, self.banned_places = block.locate(queries["banned"])
        self.useful_copies = self.k + np.bincount(
            self.banned_rows, minlength=queries.num_rows
        )
        # Chunks of (query rows, item positions, score upper bounds).
        self.candidates = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        self.n_unranked = 0

    def run(self) -> _Matches:
        """Search the block and return the ranked matches for all queries."""
        self._visit_strips()
        return self._ranked()

    def _visit_strips(self) -> None:
        """Scan each query's most promising strip, then its other unpruned strips, largest norm and nearest first."""
        cones = self.block.cones
        primary_strips = cones.most_promising(self.directions)
        upper_bounds = self._ceilings()
        order = np.lexsort((-(cones.axes @ self.directions.mean(axis=0)), -cones.reach))
        for strip in np.unique(primary_strips):
            self._visit(strip, np.flatnonzero(primary_strips == strip))
        upper_bounds[primary_strips, np.arange(len(primary_strips))] = -np.inf
        for strip in order:
            self._visit(
                strip,
                np.flatnonzero(upper_bounds[strip] * cones.reach[strip] >= self.bar),
            )

    def _ceilings(self) -> np.ndarray:
        """Return an upper bound on the item-query cosine similarity for each (strip, query) pair."""
        block = self.block
        n_pivots = len(self.directions) // _QUERIES_PER_PIVOT
        upper_bounds = np.empty(
            (len(block.cones.reach), len(self.directions)), np.float32
        )
        chunks = list(zip(steps(upper_bounds.T), steps(self.directions)))
        for chunk_bounds, directions in chunks:
            chunk_bounds[:] = block.cones.ceilings(directions).T
        if block.ranking.cosine and n_pivots:
            strips = np.split(block.scaled, block.bounds[1:-1])
            planes = Planes.touching(
                strips, block.cones.axes, _select_pivots(self.directions, n_pivots)
            )
            for chunk_bounds, directions in chunks:
                np.minimum(
                    chunk_bounds, planes.ceilings(directions).T, out=chunk_bounds
                )
        return upper_bounds

    def _visit(self, strip: int, rows: np.ndarray) -> None:
        (start, stop), max_norm = (
            self.block.bounds[strip : strip + 2],
            self.block.cones.reach[strip],
        )
        rows = rows[
            self.useful_copies[rows] > self.block.earlier_copies[start:stop].min()
        ]
        if not len(rows):
            return
        items = self.block.scaled[start:stop]
        # With one column per query, NumPy vectorises the max across queries instead of reducing each short row.
        maxima = np.concatenate(
            [
                (items @ self.directions.take(chunk, axis=0).T).max(axis=0)
                for chunk in steps(rows)
            ]
        )
        for active_rows in steps(
            rows[(maxima + self.slack) * max_norm >= self.bar[rows]]
        ):
            scores = self.directions[active_rows] @ items.T
            self._rule_out(scores, active_rows, start, stop)
            self._take(scores, active_rows, start, max_norm)

    def _rule_out(
        self, scores: np.ndarray, rows: np.ndarray, start: int, stop: int
    ) -> None:
        """Mask the scores of excluded items and of duplicate vectors that tie-breaking keeps out of the top k."""
        in_strip = slice(*np.searchsorted(self.banned_places, (start, stop)))
        row_idx = np.searchsorted(rows, self.banned_rows[in_strip]) % len(rows)
        is_active = rows[row_idx] == self.banned_rows[in_strip]
        scores[row_idx[is_active], self.banned_places[in_strip][is_active] - start] = (
            -np.inf
        )
        if self.block.earlier_copies[start:stop].max() >= self.k:
            scores[
                self.block.earlier_copies[start:stop] >= self.useful_copies[rows, None]
            ] = -np.inf

    def _take(
        self, scores: np.ndarray, rows: np.ndarray, start: int, reach: float
    ) -> None:
        """Update the pruning thresholds and collect the candidates that could meet them."""
        lower_bounds = (
            np.sort(scores)[:, -self.k :] - self.slack
        ) * reach - self.tie_widths[rows, None]
        merged_bounds = np.hstack([self.leaders[rows], lower_bounds])
        self.leaders[rows] = np.sort(merged_bounds)[:, -self.k :]
        self.bar[rows] = self.leaders[rows, 0]
        is_candidate = scores >= np.float32(self.bar[rows, None] / reach - self.slack)
        row_idx, offsets = np.divmod(np.flatnonzero(is_candidate), scores.shape[1])
        self.candidates.append(
            (
                rows[row_idx],
                start + offsets,
                (scores[row_idx, offsets] + self.slack) * reach,
            )
        )
        self.n_unranked += len(row_idx)
        # The buffer only grows this large with many near ties. Ranking compacts it to k candidates per query.
        if self.n_unranked > _MAX_CANDIDATES:
            top_k = self._ranked()
            self.candidates, self.n_unranked = [
                (top_k.rows, top_k.places, np.full(len(top_k.rows), np.inf))
            ], 0

    def _ranked(self) -> _Matches:
        rows, positions, upper_bounds = map(np.concatenate, zip(*self.candidates))
        is_candidate = upper_bounds >= self.bar[rows]
        rows = rows[is_candidate]
        positions = positions[is_candidate]
        similarities = np.empty(len(rows))
        for chunk in steps(np.arange(len(rows)), _VECTORS_PER_SLICE):
            similarities[chunk] = self._similarities(rows[chunk], positions[chunk])
        sort_keys = self._merits(similarities)
        is_eligible = (similarities > self.block.ranking.floor) & (
            sort_keys >= self._merits(self.least_wanted[rows])
        )
        order = np.lexsort((self.block.ids[positions], -sort_keys, rows))
        order = order[is_eligible[order]]
        ranks = _run_positions(rows[order, None]) + 1
        top_k_idx = order[ranks <= self.k]
        return _Matches(
            rows[top_k_idx],
            positions[top_k_idx],
            ranks[ranks <= self.k],
            similarities[top_k_idx],
        )

    def _similarities(self, rows: np.ndarray, positions: np.ndarray) -> np.ndarray:
        left = self.vectors[rows]
        right = self.block.vectors[positions].astype(float)
        if not self.block.ranking.cosine:
            return rowwise_dot(left, right)
        return rowwise_dot(left, right) / (
            np.sqrt(rowwise_dot(left, left)) * np.sqrt(rowwise_dot(right, right))
        )

    def _merits(self, similarities: np.ndarray) -> np.ndarray:
        return (
            np.rint(similarities * self.block.ranking.steps)
            if self.block.ranking.steps
            else similarities
        )


def _select_pivots(directions: np.ndarray, n: int) -> np.ndarray:
    """Cluster the directions into at most `n` pivots, shuffling first so that input order doesn't bias them."""
    return spherical_kmeans(
        np.random.default_rng(0).permutation(directions).astype(float), n
    )


def _run_positions(rows: np.ndarray) -> np.ndarray:
    """Return each matrix row's zero-based position within its run of consecutive equal rows."""
    indices = np.arange(len(rows))
    is_run_start = np.ones(len(rows), bool)
    is_run_start[1:] = (rows[1:] != rows[:-1]).any(axis=1)
    return indices - np.maximum.accumulate(indices * is_run_start)
