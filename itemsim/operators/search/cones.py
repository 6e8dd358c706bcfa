"""Partitioning of vectors into cells by direction and norm, with upper bounds on a query's similarity per cell.

Uses the cone bound from Ram and Gray, "Maximum Inner-Product Search Using Cone Trees", 2012. Cosine similarity is also
bounded by separating hyperplanes, following Ramaswamy and Rose, "Adaptive Cluster Distance Bounding", 2011.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SAMPLE_PER_CELL = 32

_AXIS_ITERATIONS = 5


def to_feature_matrix(
    table: pa.Table | pa.RecordBatch, dtype: type | None = np.float64
) -> np.ndarray:
    """Convert the `features` column to a matrix. Requires at least one row; `dtype=None` keeps the input precision."""
    return np.asarray(pc.list_flatten(table["features"]), dtype=dtype).reshape(
        table.num_rows, -1
    )


def rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise dot products with a fixed summation order, so that equal vectors always tie exactly."""
    return sum((left * right).T)


def to_polar(
    vectors: np.ndarray, cosine: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's unit vector and L2 norm (1 if `cosine` is set). Both are 0 for a zero row."""
    norms = np.sqrt(rowwise_dot(vectors, vectors))
    return vectors / np.where(norms > 0, norms, 1)[:, None], (
        np.sign(norms) if cosine else norms
    )


def rounding_tolerance(rank: int) -> float:
    """Return a strict upper bound on the error of a single-precision dot product of vectors with norm at most 1."""
    return (rank + 8) * 2.0**-23


def steps(rows: np.ndarray | pa.RecordBatch, chunk_size: int = 512) -> list:
    """Split rows into consecutive chunks. The default size keeps their matrix products in the CPU cache."""
    return [
        rows[start : start + chunk_size] for start in range(0, len(rows), chunk_size)
    ]


class Grid:
    """Partitions vectors into bands by norm, then clusters each band by direction.

    Each band holds half as many vectors as the one below. Without bands, a few high-norm vectors would loosen the
    bound of every cell.
    """

    def __init__(self, directions: np.ndarray, norms: np.ndarray, n_cells: int):
        """Fit about `n_cells` cells to a sample, which must be in random order."""
        quantiles = 1 - 0.5 ** np.arange(n_cells.bit_length())
        self.band_starts = np.unique(np.quantile(norms, quantiles, method="lower"))[1:]
        band_ids = self._bands(norms)
        bands = [
            directions[band_ids == band] for band in range(len(self.band_starts) + 1)
        ]
        self.band_axes = [
            spherical_kmeans(band, max(n_cells * len(band) // len(norms), 1))
            for band in bands
        ]
        self.axes = np.vstack(self.band_axes)

    def assign(
        self, directions: np.ndarray, norms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Assign each vector to the nearest axis in its band, returning its cell id and its cosine with that axis."""
        band_ids = self._bands(norms)
        cells = np.empty(len(norms), np.int64)
        cell_offset = 0
        for band, axes in enumerate(self.band_axes):
            cells[band_ids == band] = cell_offset + nearest_axes(
                directions[band_ids == band], axes
            )
            cell_offset += len(axes)
        return cells, rowwise_dot(directions, self.axes[cells])

    def _bands(self, norms: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.band_starts, norms, side="right")


class Cones(NamedTuple):
    """Bounding cone per group of vectors: an axis, the maximum angle to it (`spread`) and maximum norm (`reach`)."""

    axes: np.ndarray
    spread: np.ndarray
    reach: np.ndarray

    @classmethod
    def around(
        cls, axes: np.ndarray, min_cos: np.ndarray, max_norms: np.ndarray
    ) -> "Cones":
        """Build bounding cones, widened so that they contain their members despite rounding error."""
        return cls(
            axes,
            np.minimum(
                _angle(min_cos) + 2 * rounding_tolerance(axes.shape[1]) ** 0.5, np.pi
            ),
            max_norms,
        )

    def ceilings(self, directions: np.ndarray) -> np.ndarray:
        """For each (cone, direction) pair, return an upper bound on any member's cosine with that direction."""
        spread = self.spread.astype(np.float32)[:, None]
        cosines = self.axes.astype(np.float32) @ directions.astype(np.float32).T
        np.clip(cosines, -1, np.cos(spread), out=cosines)
        sines = np.sqrt(1 - cosines * cosines)
        return (
            cosines * np.cos(spread)
            + sines * np.sin(spread)
            + rounding_tolerance(self.axes.shape[1])
        )

    def most_promising(self, directions: np.ndarray) -> np.ndarray:
        """For each direction, return the cone whose axis, scaled by its maximum norm, has the largest dot product."""
        return nearest_axes(
            directions, self.axes * (self.reach / self.reach.max())[:, None]
        )


class Planes(NamedTuple):
    """One bounding hyperplane per (group, pivot) pair, with the whole group on the side facing away from the pivot.

    In high dimensions, cone bounds are loose because members deviate in many directions, though only slightly along
    any one. Each hyperplane is orthogonal to the line from the group's axis to the pivot. Its offset, `overhang`, is
    the maximum of cos(member, pivot) - cos(member, axis), and may be omitted if no member is closer to a pivot than
    to its own axis.
    """

    axes: np.ndarray
    pivots: np.ndarray
    overhang: np.ndarray | None = None

    @classmethod
    def touching(
        cls, groups: list[np.ndarray], axes: np.ndarray, pivots: np.ndarray
    ) -> "Planes":
        """Build the tightest (supporting) hyperplanes for groups of unit vectors, one group per axis."""
        axes, pivots = axes.astype(np.float32), pivots.astype(np.float32)
        offsets = [
            (group @ (pivots - axis).T).max(axis=0) for group, axis in zip(groups, axes)
        ]
        return cls(axes, pivots, np.stack(offsets))

    def ceilings(self, directions: np.ndarray) -> np.ndarray:
        """Return a cosine upper bound per (group, direction) pair, using the plane of the direction's nearest pivot."""
        axes = self.axes.astype(np.float32)
        directions = directions.astype(np.float32)
        pivot_idx = nearest_axes(directions, self.pivots)
        tolerance = rounding_tolerance(axes.shape[1])
        pivots = self.pivots[pivot_idx].astype(np.float32)
        margins = -axes @ directions.T
        margins += rowwise_dot(directions, pivots) - 4 * tolerance
        if self.overhang is not None:
            margins -= self.overhang.take(pivot_idx, axis=1)
        # The distance to a plane is margin / ||pivot - axis||, and the cosine is at most 1 - distance**2 / 2.
        cosine_distances = np.square(np.maximum(margins, 0, out=margins), out=margins)
        cosine_distances /= -4 * axes @ pivots.T + 4 * (1 + tolerance)
        return 1 + tolerance - cosine_distances


def _angle(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def nearest_axes(directions: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Return the index of the axis with the largest dot product for each direction."""
    axes_t = axes.T.astype(np.float32)
    nearest = [
        (chunk @ axes_t).argmax(axis=1)
        for chunk in steps(directions.astype(np.float32))
    ]
    return np.concatenate([np.empty(0, np.int64), *nearest])


def spherical_kmeans(directions: np.ndarray, n_clusters: int) -> np.ndarray:
    """Return spherical k-means centroids, initialised from the first `n_clusters` directions."""
    centroids = directions[:n_clusters]
    for _ in range(_AXIS_ITERATIONS):
        sums = centroids.copy()
        np.add.at(sums, nearest_axes(directions, centroids), directions)
        centroids, _ = to_polar(sums)
    return centroids
