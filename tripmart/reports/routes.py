"""Reports on routes (ordered pickup and dropoff location pairs) and the route graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.money import money_sum
from tripmart.operators.quantiles import quantile, build_ranked_histogram
from tripmart.operators.walks import all_pairs_shortest_paths, page_rank
from tripmart.plans.enrich import with_borough, with_zone
from tripmart.schemas import ROUTE_KEY
from tripmart.sources.scratch import stage


def route_statistics(trips: DataFrame) -> DataFrame:
    """Return the origin-destination matrix with trip volume, revenue and exact travel time quantiles."""
    trips_with_route = trips.dropna(subset=ROUTE_KEY)
    durations = (
        build_ranked_histogram(
            trips_with_route,
            ROUTE_KEY,
            "if(trip_duration_min > 0, trip_duration_min, NULL)",
        )
        .groupBy(*ROUTE_KEY)
        .agg(quantile(0.5).alias("median_minutes"), quantile(0.9).alias("p90_minutes"))
    )
    volumes = trips_with_route.groupBy(*ROUTE_KEY).agg(
        F.count("*").alias("trip_count"),
        F.count_distinct("vendor_id").alias("vendor_count"),
        money_sum("total_amount").alias("revenue"),
        F.avg("trip_distance").alias("avg_distance"),
    )
    return volumes.join(durations, list(ROUTE_KEY))


def top_routes_per_borough(
    trips: DataFrame, zones: DataFrame, count: int = 5
) -> DataFrame:
    """Return the busiest routes between known zones, per month and pickup borough."""
    window = Window.partitionBy("trip_month", "borough")
    return (
        trips.dropna(subset=["trip_date"])
        .groupBy(F.trunc("trip_date", "month").alias("trip_month"), *ROUTE_KEY)
        .agg(F.count("*").alias("trip_count"))
        .transform(with_borough, zones)
        .transform(with_zone, zones, "dropoff", how="inner")
        .select(
            "trip_month",
            "borough",
            F.row_number()
            .over(window.orderBy(F.desc("trip_count"), *ROUTE_KEY))
            .alias("route_rank"),
            *ROUTE_KEY,
            "pickup_zone",
            "dropoff_zone",
            "trip_count",
            (F.col("trip_count") / F.sum("trip_count").over(window)).alias(
                "borough_share"
            ),
        )
        .filter(F.col("route_rank") <= count)
    )


def flow_rank(trips: DataFrame) -> DataFrame:
    """Return each location's outbound and inbound trip counts and its trip-weighted PageRank."""
    routes = stage(
        trips.dropna(subset=ROUTE_KEY)
        .groupBy(*ROUTE_KEY)
        .count()
        .toDF("src", "dst", "weight")
    )
    departures = routes.select(
        F.col("src").alias("node"), F.col("weight").alias("out"), F.lit(0).alias("in")
    )
    arrivals = routes.select(
        F.col("dst").alias("node"), F.lit(0).alias("out"), F.col("weight").alias("in")
    )
    return (
        departures.unionByName(arrivals)
        .groupBy("node")
        .agg(F.sum("out").alias("trips_out"), F.sum("in").alias("trips_in"))
        .join(page_rank(routes), "node")
        .withColumnsRenamed({"node": "location_id", "rank": "flow_rank"})
    )


def fastest_paths(trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Return shortest travel times between locations, using median durations of routes with at least ``min_trips``."""
    valid_trips = trips.filter(
        "trip_duration_min > 0 AND pickup_location_id != dropoff_location_id"
    )
    edges = stage(
        build_ranked_histogram(valid_trips, ROUTE_KEY, "trip_duration_min")
        .filter(F.col("value_count") >= min_trips)
        .groupBy(*ROUTE_KEY)
        .agg(quantile(0.5))
        .toDF("src", "dst", "cost")
    )
    return (
        all_pairs_shortest_paths(edges)
        .join(edges.withColumnRenamed("cost", "direct_minutes"), ["src", "dst"], "left")
        .withColumnsRenamed(
            {"src": "origin_id", "dst": "destination_id", "cost": "fastest_minutes"}
        )
    )
