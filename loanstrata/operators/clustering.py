"""Low-dimensional k-means clustering that needs only a few full scans of the data.

The points are first aggregated into the cells of a fine grid. MLlib k-means then runs on the weighted
cell means with several random initializations. A few final iterations on all points refine the centroids.
"""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanstrata.concurrency import run_concurrently
from loanstrata.functions.sql import literal
from loanstrata.sources.storage import materialize

Centroid = tuple[float, ...]

# Grid cell width and convergence tolerance for centroid movement, both in standard deviations of the points.
_CELL_WIDTH = 0.4
_TOLERANCE = 0.02

_MAX_ITERATIONS = 300


def fit_centroids(
    points_df: DataFrame, feature_cols: Sequence[str], k: int, starts: int = 6
) -> list[Centroid]:
    """Return the sorted centroids of `k` non-empty clusters, or fewer if there are fewer distinct points."""
    variances = list(points_df.agg(*map(F.var_pop, feature_cols)).first())
    if None in variances:
        return []
    stddev = math.sqrt(sum(variances) / len(feature_cols)) or 1.0
    cells_df = (
        points_df.groupBy(
            [F.rint(F.col(name) / (_CELL_WIDTH * stddev)) for name in feature_cols]
        )
        .agg(
            F.array(*map(F.avg, feature_cols)).alias("mean"), F.count("*").alias("rows")
        )
        .select("mean", "rows")
    )
    cells_df = materialize(cells_df, "grid-cells")
    vectors_df = cells_df.select(
        array_to_vector(F.col("mean")).alias("features"), "rows"
    )

    def fit_kmeans(seed: int) -> tuple[float, list[Centroid]]:
        model = KMeans(
            k=k, weightCol="rows", seed=seed, tol=_TOLERANCE * stddev, maxIter=100
        ).fit(vectors_df)
        return model.summary.trainingCost, [
            tuple(centroid.tolist()) for centroid in model.clusterCenters()
        ]

    centroids = [tuple(cell.mean) for cell in cells_df.take(k + 1)]
    if len(centroids) > k:
        _, centroids = min(
            run_concurrently(points_df.sparkSession, fit_kmeans, range(starts))
        )
    return _refine_centroids(
        points_df, feature_cols, sorted(centroids), k, 2 * _TOLERANCE * stddev
    )


def assign_clusters(
    points_df: DataFrame, feature_cols: Sequence[str], centroids: Sequence[Centroid]
) -> DataFrame:
    """Add each point's nearest `cluster` (1-based, lowest index on ties) and its `squared_distance`."""

    def build_squared_distance_sql(centroid: Centroid) -> str:
        diffs = [
            f"({name} - {literal(coordinate)})"
            for name, coordinate in zip(feature_cols, centroid, strict=True)
        ]
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    distances = F.expr(
        f"CAST(array({', '.join(map(build_squared_distance_sql, centroids))}) AS array<double>)"
    )
    min_distance = F.array_min("_distances")
    return (
        points_df.withColumn("_distances", distances)
        .withColumns(
            {
                "cluster": F.array_position("_distances", min_distance).cast("int"),
                "squared_distance": min_distance,
            }
        )
        .drop("_distances")
    )


def _refine_centroids(
    points_df: DataFrame,
    feature_cols: Sequence[str],
    centroids: list[Centroid],
    k: int,
    tolerance: float,
) -> list[Centroid]:
    """Run Lloyd's algorithm until convergence, initializing missing centroids at the farthest points."""
    for _ in range(_MAX_ITERATIONS):
        cluster_stats = (
            assign_clusters(points_df, feature_cols, centroids)
            .groupBy("cluster")
            .agg(
                F.array(*map(F.avg, feature_cols)).alias("mean"),
                F.max("squared_distance").alias("reach"),
                (
                    F.array(*map(F.min, feature_cols))
                    != F.array(*map(F.max, feature_cols))
                ).alias("divisible"),
            )
            .collect()
        )
        means = [tuple(row.mean) for row in cluster_stats]
        splittable = [
            (row.reach, row.cluster) for row in cluster_stats if row.divisible
        ]
        if splittable and len(cluster_stats) < k:
            widest_df = assign_clusters(points_df, feature_cols, centroids).filter(
                F.col("cluster") == max(splittable)[1]
            )
            means.append(
                tuple(
                    widest_df.orderBy(F.desc("squared_distance"), *feature_cols)
                    .select(*feature_cols)
                    .first()
                )
            )
        elif len(cluster_stats) == len(centroids):
            if all(
                math.dist(row.mean, centroids[row.cluster - 1]) <= tolerance + 1e-9
                for row in cluster_stats
            ):
                return centroids
        centroids = sorted(means)
    raise RuntimeError(f"The centres did not come to rest in {_MAX_ITERATIONS} turns")
