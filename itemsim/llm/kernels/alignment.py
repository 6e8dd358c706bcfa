"""Banded edit distance, vectorised over many pairs of sequences."""

from typing import NamedTuple

import numpy as np

_INFINITE_DISTANCE = 1 << 30
_INITIAL_BAND_WIDTH = 32
_ROWS_PER_CHECK = 64


class Sequences(NamedTuple):
    """Sequences stored as arbitrary start offsets and lengths into a shared `units` array."""

    units: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def take(self, indices: np.ndarray | slice) -> "Sequences":
        return Sequences(self.units, self.starts[indices], self.lengths[indices])


def banded_edit_distances(
    patterns: Sequences,
    texts: Sequences,
    band_starts: np.ndarray,
    width: int,
    cutoff: int,
    anywhere: bool = False,
) -> np.ndarray:
    """Compute the edit distance from each pattern to its text, or to its best-matching substring if `anywhere` is set.

    Alignments are restricted to the `width` diagonals (text position minus pattern position) starting at `band_starts`.
    Distances above `cutoff`, including pairs with no alignment in the band, are returned as arbitrary values above it.
    """
    order = np.argsort(-patterns.lengths, kind="stable")
    patterns = patterns.take(order)
    texts = texts.take(order)
    band_offsets = np.arange(width, dtype=np.int32)
    diagonals = band_starts[order, None] + band_offsets
    costs = np.where(
        diagonals < 0, _INFINITE_DISTANCE, 0 if anywhere else diagonals
    ).astype(np.int32)
    text_offsets = texts.starts[:, None] + diagonals
    n_active = np.searchsorted(
        -patterns.lengths, -np.arange(patterns.lengths.max(initial=0))
    )
    for row, n in enumerate(n_active.tolist()):
        if row % _ROWS_PER_CHECK == 0 and costs[:n].min() > cutoff:
            break
        mismatches = (
            texts.units.take(text_offsets[:n] + row, mode="clip")
            != patterns.units[patterns.starts[:n, None] + row]
        )
        next_costs = costs[:n] + mismatches
        np.minimum(next_costs[:, :-1], costs[:n, 1:] + 1, out=next_costs[:, :-1])
        costs[:n] = (
            np.minimum.accumulate(next_costs - band_offsets, axis=1) + band_offsets
        )
    overshoot = diagonals + (patterns.lengths - texts.lengths)[:, None]
    distances = np.empty(len(order), np.int64)
    distances[order] = np.where(
        overshoot <= 0 if anywhere else overshoot == 0, costs, _INFINITE_DISTANCE
    ).min(axis=1)
    return distances


def is_within_edit_distance(
    left: Sequences, right: Sequences, max_edits: np.ndarray
) -> np.ndarray:
    """Check whether each pair's edit distance is at most its `max_edits`. The band widens only for unresolved pairs."""
    length_diffs = right.lengths - left.lengths
    is_within = np.zeros(len(max_edits), bool)
    is_unresolved = np.abs(length_diffs) <= max_edits
    width = _INITIAL_BAND_WIDTH
    while is_unresolved.any():
        active = np.flatnonzero(is_unresolved & (np.abs(length_diffs) < width))
        band_starts = (length_diffs[active] - width + 1) // 2
        cutoff = max_edits[active].max(initial=0)
        distances = banded_edit_distances(
            left.take(active), right.take(active), band_starts, width, cutoff
        )
        is_within[active] = distances <= max_edits[active]
        is_unresolved[active] = ~is_within[active] & (width < max_edits[active] + 2)
        width = min(4 * width, int(max_edits[is_unresolved].max(initial=0)) + 2)
    return is_within
