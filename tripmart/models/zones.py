"""Cluster pickup locations by hourly demand profile, such as commuter, office or nightlife areas."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.parallel import parallel_map
from tripmart.sources.scratch import stage


def build_hourly_profiles(trips: DataFrame, min_trips: int) -> DataFrame:
    """Return the 24 hourly pickup ``shares`` of each location with at least ``min_trips`` timestamped trips."""
    shares_sql = ", ".join(
        f"sum(if(pickup_hour = {hour}, count, 0)) / sum(count)" for hour in range(24)
    )
    return (
        trips.dropna(subset=["pickup_location_id", "pickup_hour"])
        .groupBy("pickup_location_id", "pickup_hour")
        .count()
        .groupBy("pickup_location_id")
        .agg(
            F.expr("sum(count) AS trip_count"), F.expr(f"array({shares_sql}) AS shares")
        )
        .filter(F.col("trip_count") >= min_trips)
    )


def cluster_zones(
    trips: DataFrame, num_clusters: int = 4, min_trips: int = 20, num_runs: int = 4
) -> DataFrame:
    """Return each profiled location's k-means cluster and its distance from the centroid.

    K-means can converge to a local minimum or leave a cluster empty, so the best of ``num_runs`` is kept.
    Clusters are numbered from 1 by their smallest location ID, and never outnumber distinct profiles.
    """
    profiles = stage(build_hourly_profiles(trips, min_trips)).withColumn(
        "features", array_to_vector(F.col("shares"))
    )
    num_clusters = min(num_clusters, profiles.select("shares").distinct().count())
    if num_clusters <= 1:
        return profiles.selectExpr(
            "pickup_location_id",
            "trip_count",
            "1 AS cluster_no",
            "0D AS centre_distance",
        )

    def fit_kmeans(seed: int) -> tuple[KMeansModel, list[int]]:
        """Return a converged model and its non-empty cluster IDs, ordered by smallest location ID."""
        model = KMeans(
            k=num_clusters, seed=seed, initSteps=num_clusters, maxIter=500, tol=1e-9
        ).fit(profiles)
        min_location_ids = (
            model.transform(profiles)
            .groupBy("prediction")
            .min("pickup_location_id")
            .collect()
        )
        return model, [
            cluster_id
            for cluster_id, _ in sorted(min_location_ids, key=lambda row: row[1])
        ]

    runs = parallel_map(trips.sparkSession, fit_kmeans, range(num_runs))
    model, cluster_order = min(
        runs, key=lambda run: (-len(run[1]), run[0].summary.trainingCost)
    )
    centroids_sql = ", ".join(
        f"array({', '.join(f'{share}D' for share in centroid)})"
        for centroid in model.clusterCenters()
    )
    squared_diffs_sql = f"zip_with(shares, array({centroids_sql})[prediction], (share, centre) -> pow(share - centre, 2))"
    return model.transform(profiles).select(
        "pickup_location_id",
        "trip_count",
        F.array_position(F.lit(cluster_order), F.col("prediction"))
        .cast("int")
        .alias("cluster_no"),
        F.expr(
            f"sqrt(aggregate({squared_diffs_sql}, 0D, (total, square) -> total + square)) AS centre_distance"
        ),
    )
