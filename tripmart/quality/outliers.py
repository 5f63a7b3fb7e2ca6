"""Detect anomalies that the row-level rules miss: fare outliers and near-duplicates with shifted timestamps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.money import is_finite
from tripmart.functions.times import to_microseconds
from tripmart.operators.joins import join_lookup
from tripmart.operators.proximity import cluster_nearby
from tripmart.operators.quantiles import quantile, build_ranked_histogram
from tripmart.schemas import ROUTE_KEY, TRIP_KEY
from tripmart.sources.scratch import stage

# The scale is large enough for any fare but small enough to round off floating-point error.
_AMOUNT_TYPE = "decimal(38, 9)"


def find_fare_outliers(
    trips: DataFrame, factor: float = 3, min_route_trips: int = 5
) -> DataFrame:
    """Find trips whose fare exceeds ``factor`` times the exact median fare of their route.

    Amounts are compared as decimals to avoid floating-point error, so 9.90 does not exceed 3 * 3.30.
    """
    fare = F.col("fare_amount")
    threshold = factor * F.col("median_fare")
    is_outlier = (fare > threshold) & F.coalesce(
        fare.try_cast(_AMOUNT_TYPE) > threshold.try_cast(_AMOUNT_TYPE), F.lit(True)
    )
    eligible_trips = stage(
        trips.dropna(subset=ROUTE_KEY)
        .filter(is_finite("fare_amount") & (fare > 0))
        .select(*TRIP_KEY, fare)
    )
    route_stats = stage(
        build_ranked_histogram(eligible_trips, ROUTE_KEY, "fare_amount")
        .groupBy(*ROUTE_KEY)
        .agg(
            F.max("value_count").alias("route_trips"),
            quantile(0.5).alias("median_fare"),
        )
        .filter(F.col("route_trips") >= min_route_trips)
    )
    return (
        join_lookup(eligible_trips, route_stats, ROUTE_KEY, how="inner")
        .filter(is_outlier)
        .withColumn("fare_ratio", fare / F.col("median_fare"))
    )


def find_near_duplicates(trips: DataFrame, tolerance_seconds: int = 60) -> DataFrame:
    """Find trips with the same vendor and route whose pickup and dropoff times both match within the tolerance.

    Matches are clustered transitively, and exact duplicates of a trip key count once. Each trip in a cluster
    of two or more is returned with the cluster size and the timestamps of the cluster's earliest trip.
    """
    pickup = F.col("pickup_datetime")
    dropoff = F.col("dropoff_datetime")
    coordinates = {
        "x": to_microseconds("pickup_datetime"),
        "y": to_microseconds("dropoff_datetime"),
    }
    points = trips.select(*TRIP_KEY).dropna().withColumns(coordinates)
    clustered_trips = stage(
        cluster_nearby(points, ["vendor_id", *ROUTE_KEY], tolerance_seconds * 1_000_000)
    )
    cluster_stats = (
        clustered_trips.groupBy("cluster")
        .agg(
            F.count("*").alias("cluster_size"),
            F.min(F.struct(pickup, dropoff)).alias("first"),
        )
        .filter(F.col("cluster_size") > 1)
        .select("cluster", "cluster_size", "first.*")
        .withColumnsRenamed(
            {"pickup_datetime": "first_pickup", "dropoff_datetime": "first_dropoff"}
        )
    )
    is_first = (pickup == F.col("first_pickup")) & (dropoff == F.col("first_dropoff"))
    return join_lookup(clustered_trips, cluster_stats, ["cluster"], how="inner").select(
        *TRIP_KEY,
        "cluster_size",
        "first_pickup",
        "first_dropoff",
        is_first.alias("is_first"),
    )
