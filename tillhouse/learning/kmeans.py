"""Lloyd's k-means with explicit initial centroids, using one aggregation per iteration.

Spark ML's k-means uses random initialization. Segments that are tracked from week to week need
deterministic, data-driven initialization, so that the same customers produce the same segments.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Centroids = list[tuple[float, ...]]


@dataclass(frozen=True)
class KMeansIteration:
    """The result of one iteration: the centroids used for assignment (``before``) and the updated ones (``after``).

    ``reassigned`` is the fraction of the total weight that changed cluster since the previous iteration.
    """

    before: Centroids
    after: Centroids
    reassigned: float


def squared_distances(features: Sequence[str], centroids: Centroids) -> Column:
    """Return an array of a row's squared Euclidean distances to the centroids."""
    diffs = [
        [
            f"(`{name}` - {coord!r}D)"
            for name, coord in zip(features, centroid, strict=True)
        ]
        for centroid in centroids
    ]
    distances = [
        " + ".join(f"{diff} * {diff}" for diff in centroid_diffs)
        for centroid_diffs in diffs
    ]
    return F.expr(f"array({', '.join(distances)})")


def nearest_centroid(features: Sequence[str], centroids: Centroids) -> Column:
    """Return the index of the nearest centroid, breaking ties by lowest index."""
    distances = squared_distances(features, centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def iterate_kmeans(
    points: DataFrame, features: Sequence[str], centroids: Centroids
) -> Iterator[KMeansIteration]:
    """Yield iterations indefinitely. ``points`` needs a ``weight`` column; empty clusters keep their centroid."""
    previous = None
    while True:
        cluster = nearest_centroid(features, centroids)
        is_reassigned = (
            F.lit(True)
            if previous is None
            else cluster != nearest_centroid(features, previous)
        )
        cluster_stats = (
            points.groupBy(cluster.alias("cluster"))
            .agg(
                F.sum("weight").alias("weight"),
                F.sum(F.col("weight") * is_reassigned.cast("int")).alias("moved"),
                F.array(
                    *[F.sum(F.col("weight") * F.col(name)) for name in features]
                ).alias("sums"),
            )
            .collect()
        )
        means = {
            row.cluster: tuple(value / row.weight for value in row.sums)
            for row in cluster_stats
        }
        previous, centroids = centroids, [
            means.get(index, centroid) for index, centroid in enumerate(centroids)
        ]
        total_weight = sum(row.weight for row in cluster_stats)
        yield KMeansIteration(
            previous,
            centroids,
            sum(row.moved for row in cluster_stats) / max(total_weight, 1),
        )
