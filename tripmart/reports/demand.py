"""Taxi demand reports by time and location."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.times import day_name
from tripmart.operators.overlaps import daily_peak_overlap
from tripmart.plans.enrich import with_borough
from tripmart.plans.rules import PLAUSIBLE_TRIP_CONDITION


def weekday_hour_demand(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute trip count and average speed per pickup borough, day of week and hour."""
    plausible_filter = f"FILTER (WHERE {PLAUSIBLE_TRIP_CONDITION})"
    avg_speed = F.expr(
        f"60 * sum(trip_distance) {plausible_filter} / sum(trip_duration_min) {plausible_filter}"
    )
    share = F.col("trip_count") / F.sum("trip_count").over(
        Window.partitionBy("borough")
    )
    return (
        with_borough(trips.dropna(subset=["trip_date"]), zones)
        .groupBy("borough", day_name("trip_date").alias("day_name"), "pickup_hour")
        .agg(F.count("*").alias("trip_count"), avg_speed.alias("avg_mph"))
        .select(
            "borough",
            "day_name",
            "pickup_hour",
            "trip_count",
            share.alias("borough_share"),
            "avg_mph",
        )
    )


def peak_concurrent_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the peak concurrent trip count per pickup borough and day, and when it was first reached."""
    peaks = daily_peak_overlap(
        with_borough(trips, zones), ["borough"], "pickup_datetime", "dropoff_datetime"
    )
    return peaks.withColumnsRenamed({"day": "trip_date", "peak": "peak_trips"})
