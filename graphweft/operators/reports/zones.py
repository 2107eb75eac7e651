"""K-means clustering of battle locations, run for all maps at once.

Spark aggregates each map's points into a grid of bounded size. Initial centroids are fitted on that
grid, then refined in Spark using all points.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from graphweft.operators.reports.standings import exclude_tutorial
from graphweft.plans.frames import aggregate, skew_join
from graphweft.plans.scratch import materialize

# Pickle this module's functions by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Grid cells per standard deviation near the middle of a map. Cells widen towards the edges, so
# there are only a few hundred per axis even with extreme outliers.
_CELLS_PER_STDDEV = 16
_KMEANS_RESTARTS = 4
_GRID_ITERATIONS = 25

_CENTROID_EXPRS = ("sum(n * x) / sum(n) AS x", "sum(n * y) / sum(n) AS y")


def cluster_battle_zones(
    reports: DataFrame, k: int = 8, refinements: int = 1
) -> DataFrame:
    """Fit at most `k` centroids per map and return summary statistics for each cluster (zone).

    Zones are numbered from 1 by `center_x`, then `center_y`. Equidistant points go to the lower-numbered zone.
    """
    with_coords = exclude_tutorial(reports).where("x IS NOT NULL AND y IS NOT NULL")
    points = materialize(
        with_coords.selectExpr("map", "DOUBLE(x) AS x", "DOUBLE(y) AS y", "1L AS n")
    )

    def init_centroids(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values(["x", "y"])
        centroids = _weighted_kmeans(
            cells[["x", "y"]].to_numpy(), cells["n"].to_numpy(float), k
        )
        return pd.DataFrame(
            {"map": cells["map"].iloc[0], "x": centroids[:, 0], "y": centroids[:, 1]}
        )

    centroids = (
        _aggregate_to_grid(points)
        .groupBy("map")
        .applyInPandas(init_centroids, "map STRING, x DOUBLE, y DOUBLE")
    )
    for _ in range(refinements):
        centroids = aggregate(
            _assign_nearest_centre(points, centroids),
            ["map", "center_x", "center_y"],
            *_CENTROID_EXPRS,
        )

    zones = aggregate(
        _assign_nearest_centre(points, materialize(centroids.select("map", "x", "y"))),
        ["map", "center_x", "center_y"],
        "sum(n) AS n_reports",
        "sum(n * error) AS squared_error",
    )
    return zones.selectExpr(
        "map",
        "row_number() OVER (PARTITION BY map ORDER BY center_x, center_y) AS zone",
        *zones.columns[1:],
        "sum(n_reports) OVER (PARTITION BY map) AS map_reports",
    )


def _aggregate_to_grid(points: DataFrame) -> DataFrame:
    """Bin points into a grid and return the centroid and weight of each non-empty cell."""
    map_stats = aggregate(
        points,
        ["map"],
        "avg(x) AS mean_x",
        "avg(y) AS mean_y",
        "greatest(sqrt(var_pop(x) + var_pop(y)), 1E-9) AS deviation",
    )
    cell_exprs = (
        f"floor({_CELLS_PER_STDDEV} * asinh(({axis} - mean_{axis}) / deviation)) AS cell_{axis}"
        for axis in "xy"
    )
    binned = skew_join(points, map_stats, ["map"]).selectExpr(
        *points.columns, *cell_exprs
    )
    return aggregate(
        binned, ["map", "cell_x", "cell_y"], *_CENTROID_EXPRS, "sum(n) AS n"
    )


def _assign_nearest_centre(points: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add each point's nearest centroid and the squared distance to it (`error`)."""
    centroids_per_map = aggregate(
        centroids, ["map"], "collect_list(struct(x, y)) AS centres"
    )
    error_expr = "(x - c.x) * (x - c.x) + (y - c.y) * (y - c.y)"
    candidates_expr = f"transform(centres, c -> struct({error_expr} AS error, c.x AS center_x, c.y AS center_y))"
    return (
        skew_join(points, centroids_per_map, ["map"])
        .selectExpr(*points.columns, f"array_min({candidates_expr}) AS nearest")
        .select(*points.columns, "nearest.*")
    )


def _weighted_kmeans(cells: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Run weighted k-means++ several times on one map's grid and return the centroids with the lowest inertia."""
    if len(cells) <= k:
        return cells
    rng = np.random.default_rng(0)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cells[:, None] - centroids) ** 2).sum(axis=2)

    def fit_once() -> np.ndarray:
        centroids, sampling_weights = cells[:0], weights
        while len(centroids) < k and sampling_weights.any():
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(cells, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
        for _ in range(_GRID_ITERATIONS):
            labels = squared_distances(centroids).argmin(axis=1)
            cluster_weights = np.bincount(labels, weights)
            sums = np.column_stack(
                [np.bincount(labels, weights * coords) for coords in cells.T]
            )
            centroids = (
                sums[cluster_weights > 0] / cluster_weights[cluster_weights > 0, None]
            )
        return centroids

    return min(
        (fit_once() for _ in range(_KMEANS_RESTARTS)),
        key=lambda c: weights @ squared_distances(c).min(axis=1),
    )
