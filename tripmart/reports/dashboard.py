"""Queries for the nine dashboard panels. Trip inputs can be validated trips or published facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.bands import fare_category, relabel
from tripmart.functions.money import rounded_mean, rounded_sum
from tripmart.plans.enrich import (
    with_borough,
    with_both_zones,
    with_payment_type,
    with_vendor,
    with_zone,
)

# Display labels for each bucket. NIGHT has no mapping and stays uppercase.
TIME_BLOCK_LABELS = {
    "EARLY_MORNING": "Early M",
    "MORNING": "Morning",
    "AFTERNOON": "Afternoon",
    "EVENING": "Evening",
    "LATE_NIGHT": "Late Night",
}
FARE_LABELS = {
    "ZERO_OR_NEGATIVE": "Zero/Neg",
    "LOW": "Low",
    "MEDIUM": "Medium",
    "HIGH": "High",
    "PREMIUM": "Premium",
}

LATEST_TRIPS_LIMIT = 50

_TRIP_DETAIL_COLUMNS = (
    "vendor_name",
    "pickup_borough",
    "pickup_zone",
    "dropoff_borough",
    "dropoff_zone",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "total_amount",
)


def kpi_summary(trips: DataFrame) -> DataFrame:
    """Return the six dashboard KPIs as a single row."""
    return trips.agg(
        F.count("*").alias("total_trips"),
        F.sum("passenger_count").alias("total_passengers"),
        rounded_mean("fare_amount").alias("avg_fare"),
        rounded_mean("trip_distance").alias("avg_distance"),
        rounded_mean("tip_amount").alias("avg_tip"),
        rounded_sum("total_amount", places=0).alias("total_revenue"),
    )


def daily_revenue(trips: DataFrame) -> DataFrame:
    """Sum revenue per day, sorted by date ascending with nulls last."""
    daily_totals = trips.groupBy("trip_date").agg(
        rounded_sum("total_amount").alias("revenue")
    )
    return daily_totals.orderBy(F.asc_nulls_last("trip_date"))


def trips_by_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count trips per pickup borough, excluding trips with no matching zone."""
    return _count_by_label_desc(with_borough(trips, zones), F.col("borough"), "borough")


def trips_by_payment_type(trips: DataFrame, payment_types: DataFrame) -> DataFrame:
    """Count trips per payment type name, excluding trips with no matching payment type."""
    enriched = with_payment_type(trips, payment_types, how="inner")
    return _count_by_label_desc(
        enriched, F.col("payment_type_name"), "payment_type_name", count_as="cnt"
    )


def trips_by_time_block(trips: DataFrame) -> DataFrame:
    """Count trips per ``time_block`` display label."""
    return _count_by_label_desc(
        trips, relabel("time_block", TIME_BLOCK_LABELS), "time_block"
    )


def trips_by_fare_category(trips: DataFrame) -> DataFrame:
    """Count trips per fare category display label."""
    categorized = trips.withColumn("fare_category", fare_category("fare_amount"))
    return _count_by_label_desc(
        categorized, relabel("fare_category", FARE_LABELS), "fare_category"
    )


def top_pickup_zones(trips: DataFrame, zones: DataFrame, limit: int = 10) -> DataFrame:
    """Return the zone names with the most pickups, combining zone ids that share a name."""
    return _count_by_label_desc(
        with_zone(trips, zones, "pickup", how="inner"), F.col("pickup_zone"), "zone"
    ).limit(limit)


def vendor_history(dim_vendor: DataFrame) -> DataFrame:
    """Return each vendor's name history with effective dates and active status."""
    status = F.when(F.col("is_current") == 1, "Active").otherwise("Historical")
    history = dim_vendor.select(
        "vendor_id", "vendor_name", "effective_date", "end_date", status.alias("status")
    )
    return history.orderBy(F.asc_nulls_first("vendor_id"), "effective_date", "end_date")


def latest_trips(
    trips: DataFrame,
    dim_vendor: DataFrame,
    zones: DataFrame,
    limit: int = LATEST_TRIPS_LIMIT,
) -> DataFrame:
    """Return the latest trips by date with vendor and zone names, breaking ties on the displayed columns.

    The names are tie-breakers, so they must be joined before the limit is applied. Only dates that
    can appear in the result are joined: those with fewer than ``limit`` trips on later dates.
    """
    date_desc = F.desc_nulls_last("trip_date")
    running_total = F.sum("count").over(Window.orderBy(date_desc))
    top_dates = (
        trips.groupBy("trip_date")
        .count()
        .orderBy(date_desc)
        .limit(limit)
        .withColumn("reached", running_total)
    )
    cutoff_date = top_dates.agg(
        F.max(F.when(F.col("reached") >= limit, F.col("trip_date")))
    ).first()[0]
    return (
        (
            trips
            if cutoff_date is None
            else trips.filter(F.col("trip_date") >= cutoff_date)
        )
        .transform(with_vendor, dim_vendor, "vendor_name")
        .transform(with_both_zones, zones)
        .select("trip_date", *_TRIP_DETAIL_COLUMNS)
        .orderBy(date_desc, *(F.asc_nulls_last(name) for name in _TRIP_DETAIL_COLUMNS))
        .limit(limit)
    )


def _count_by_label_desc(
    trips: DataFrame, label: Column, label_as: str, count_as: str = "trip_count"
) -> DataFrame:
    counts = trips.groupBy(label.alias(label_as)).agg(F.count("*").alias(count_as))
    return counts.orderBy(F.desc(count_as), F.asc_nulls_last(label_as))
