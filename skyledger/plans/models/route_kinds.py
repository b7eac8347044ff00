"""K-means clustering of routes by traffic, duration and punctuality."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.snapshots import snapshot
from skyledger.plans.records import filter_route_records
from skyledger.schemas import ROUTE_KEY

_FEATURES = ["ln(n_flights)", "avg_air_time", "avg_arr_delay"]


def cluster_routes(
    legs: DataFrame, n_clusters: int, seed: int = 1, max_iterations: int = 500
) -> DataFrame:
    """Assign a ``cluster_id``, numbered by ascending traffic, to each route with a mean air time and arrival delay.

    Raise ``RuntimeError`` if k-means does not converge within ``max_iterations``.
    """
    route_stats = filter_route_records(legs).groupBy(*ROUTE_KEY)
    route_stats = route_stats.agg(
        F.count("*").alias("n_flights"),
        F.avg("air_time").alias("avg_air_time"),
        F.avg("arr_delay").alias("avg_arr_delay"),
    )
    scaling_metrics = {
        feature: F.expr(f"struct(avg({feature}), stddev_pop({feature}))")
        for feature in _FEATURES
    }
    routes = snapshot(route_stats.dropna(), **scaling_metrics)
    if not routes.n_rows:
        return routes.rows.withColumn("cluster_id", F.lit(0))

    standardized = [
        (F.expr(feature) - mean) / (stddev or 1)
        for feature, (mean, stddev) in routes.metrics.items()
    ]
    points = routes.rows.withColumn("features", array_to_vector(F.array(*standardized)))
    # The default solver fails when there are fewer distinct points than clusters.
    model = KMeans(
        k=n_clusters, seed=seed, maxIter=max_iterations + 1, tol=0.01, solver="row"
    ).fit(points)
    if model.summary.numIter > max_iterations:
        raise RuntimeError(
            f"k-means did not converge within {max_iterations} iterations"
        )
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    cluster_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(points).select(
        *route_stats.columns, cluster_ids[F.col("prediction")].alias("cluster_id")
    )
