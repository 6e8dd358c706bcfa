"""Cluster product vectors into segments with k-means."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from itemsim.scratch import materialise_with_count

Vector = Sequence[float]

_WARM_UP_ITERATIONS = 15


def segment_vectors(
    vectors: DataFrame, n_segments: int = 8, settled: float = 0.98, seed: int = 0
) -> DataFrame:
    """Cluster vectors with k-means and return (id, segment, segment_size, distance to the segment mean).

    `settled` is the convergence threshold: the fraction of vectors that must be nearest to their own segment's mean.
    Segments are never empty, so there are fewer than `n_segments` only if there are fewer distinct vectors.
    """
    if n_segments < 2 or not 0 <= settled <= 1:
        raise ValueError("n_segments must be at least 2, and settled a share")
    points, n_points = materialise_with_count(
        vectors.groupBy("features").agg(F.count("*").alias("weight"))
    )
    if not n_points:
        return vectors.selectExpr(
            "id", "0 AS segment", "0L AS segment_size", "0D AS distance"
        )
    if n_points <= n_segments:
        centres = sorted(point.features for point in points.collect())
    else:
        k_means = KMeans(
            k=n_segments, maxIter=_WARM_UP_ITERATIONS, seed=seed, weightCol="weight"
        )
        model = k_means.fit(points.withColumn("features", array_to_vector("features")))
        centres = [centre.tolist() for centre in model.clusterCenters()]

    while True:
        centres, segments = _fill_empty_segments(
            points, centres, min(n_segments, n_points)
        )
        means = [segment.mean for segment in segments]
        if _converged_fraction(points, centres, means) >= settled:
            break
        centres = means

    segment_index = F.col("segment")
    return _with_squared_distances(
        _with_nearest_centre(vectors, centres), means
    ).select(
        "id",
        "segment",
        F.lit([segment.n for segment in segments])[segment_index]
        .cast("bigint")
        .alias("segment_size"),
        F.sqrt(F.col("gaps")[segment_index]).alias("distance"),
    )


def _fill_empty_segments(
    points: DataFrame, centres: Sequence[Vector], n_segments: int
) -> tuple[list[Vector], list[Row]]:
    """Reseed each empty segment with the farthest outlier; return the centres and segment summaries."""
    while len(segments := _summarise_segments(points, centres)) < n_segments:
        outlier = max(segments, key=lambda segment: segment.widest).outlier
        centres = [centres[segment.segment] for segment in segments] + [outlier]
    return list(centres), segments


def _converged_fraction(
    points: DataFrame, centres: Sequence[Vector], means: Sequence[Vector]
) -> float:
    """Return the fraction of vectors that are at least as close to their own segment's mean as to any other."""
    distances = _with_squared_distances(_with_nearest_centre(points, centres), means)
    return distances.selectExpr(
        "sum(IF(gaps[segment] = array_min(gaps), weight, 0)) / sum(weight)"
    ).first()[0]


def _summarise_segments(points: DataFrame, centres: Sequence[Vector]) -> list[Row]:
    """Return one row per non-empty segment, with its index, size, mean and farthest point."""
    mean_sql = ", ".join(
        f"sum(DOUBLE(features[{i}]) * weight) / sum(weight)"
        for i in range(len(centres[0]))
    )
    groups = _with_nearest_centre(points, centres).groupBy("segment")
    summary = groups.agg(
        F.sum("weight").alias("n"),
        F.expr(f"array({mean_sql})").alias("mean"),
        F.max("gap").alias("widest"),
        F.max_by("features", "gap").alias("outlier"),
    )
    return sorted(summary.collect())


def _with_nearest_centre(vectors: DataFrame, centres: Sequence[Vector]) -> DataFrame:
    distances = _with_squared_distances(vectors, centres)
    return distances.selectExpr(
        "*",
        "array_min(gaps) AS gap",
        "INT(array_position(gaps, array_min(gaps)) - 1) AS segment",
    )


def _with_squared_distances(vectors: DataFrame, centres: Sequence[Vector]) -> DataFrame:
    """Add `gaps`, the squared distance to each centre.

    The expression is unrolled because higher-order array functions are interpreted rather than code-generated.
    """
    exprs = [
        " + ".join(f"pow(get(features, {i}) - {x!r}D, 2)" for i, x in enumerate(centre))
        for centre in centres
    ]
    return vectors.withColumn("gaps", F.expr(f"array({', '.join(exprs)})"))
