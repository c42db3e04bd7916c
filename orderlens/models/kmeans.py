"""Weighted k-means with explicit initial centroids and tie-breaking, neither of which MLlib's version offers."""

import itertools
import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, expr

Centroids = list[list[float]]

# The initialisation grid has four cells per unit and spans -4 to 4 units: at most 33 cells per feature.
_GRID_STEPS, _GRID_REACH = 4, 16
_SEED_ATTEMPTS, _SEED_PASSES = 12, 40


class KMeansResult(NamedTuple):
    """The final iteration's assignment centroids (``joined``), updated centroids (``moved``) and cluster statistics."""

    joined: Centroids
    moved: Centroids
    members: dict[int, Row]


def nearest_centroid(features: Sequence[str], centroids: Centroids) -> Column:
    """Return the zero-based index of the nearest centroid, breaking ties by lowest index."""
    distances = ", ".join(
        " + ".join(
            f"pow({feature} - {coord!r}D, 2)"
            for feature, coord in zip(features, centroid, strict=True)
        )
        for centroid in centroids
    )
    return expr(
        f"int(array_position(array({distances}), array_min(array({distances})))) - 1"
    )


def refine_centroids(
    points: DataFrame,
    features: Sequence[str],
    centroids: Centroids,
    max_passes: int | None = None,
    tolerance: float = 0.0,
) -> KMeansResult:
    """Run Lloyd's algorithm until the clusters stop changing, with one aggregation per iteration.

    Each row of ``points`` represents ``copies`` customers who spent ``cents`` each. Empty clusters keep their centroid.
    Iteration also stops after ``max_passes``, if given, or once every centroid moves less than ``tolerance``.
    """
    # Clamp the mean so that rounding errors cannot move a centroid off a cluster of identical points.
    means = [
        f"least(greatest(sum({feature} * copies) / sum(copies), min({feature})), max({feature}))"
        for feature in features
    ]
    agg_exprs = [
        f"array({', '.join(means)}) AS mean",
        "sum(copies) AS size",
        "sum(cents * copies) AS cents",
    ]
    previous_totals = None
    for _ in itertools.islice(itertools.count(), max_passes):
        clusters = points.groupBy(
            nearest_centroid(features, centroids).alias("centre")
        ).agg(*map(expr, agg_exprs))
        stats = {row.centre: row for row in clusters.collect()}
        previous_centroids, centroids = centroids, [
            stats[i].mean if i in stats else centroid
            for i, centroid in enumerate(centroids)
        ]
        totals = {
            cluster_id: (row.size, row.cents) for cluster_id, row in stats.items()
        }
        if (
            totals == previous_totals
            or max(map(math.dist, previous_centroids, centroids)) < tolerance
        ):
            break
        previous_totals = totals
    return KMeansResult(previous_centroids, centroids, stats)


def init_centroids(points: DataFrame, features: Sequence[str], k: int) -> Centroids:
    """Choose initial centroids for standardised points from the best of several k-means runs on a coarse grid.

    A single run often converges to a poor local optimum, and each restart on the grid takes only milliseconds.
    """
    grid_keys = [
        expr(
            f"least(greatest(rint({feature} * {_GRID_STEPS}), {-_GRID_REACH}), {_GRID_REACH})"
        )
        for feature in features
    ]
    grid = points.groupBy(*grid_keys).agg(
        array(*map(avg, features)).alias("mean"), F.sum("copies").alias("size")
    )
    rows = sorted(grid.collect()) or [Row(mean=[0.0] * len(features), size=1)]
    cell_means = np.array([row.mean for row in rows])
    weights = np.array([row.size for row in rows])

    rng, runs = np.random.default_rng(0), []
    for _ in range(_SEED_ATTEMPTS):
        centroids = cell_means[
            rng.choice(
                len(cell_means),
                k,
                replace=len(cell_means) < k,
                p=weights / weights.sum(),
            )
        ]
        for _ in range(_SEED_PASSES):
            distances = ((cell_means[:, None] - centroids) ** 2).sum(axis=2)
            labels = distances.argmin(axis=1)
            for label in np.unique(labels):
                centroids[label] = np.average(
                    cell_means[labels == label],
                    axis=0,
                    weights=weights[labels == label],
                )
        runs.append((weights @ distances.min(axis=1), centroids.tolist()))
    return min(runs)[1]
