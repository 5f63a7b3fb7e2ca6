"""Forecast daily trips per pickup location."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.sources.scratch import stage

# Prior strength: the weekday trip count at which a location's pattern and the city's have equal weight.
_PRIOR_TRIPS = 100


def forecast_demand(
    trips: DataFrame,
    history_start: date = date(2019, 1, 1),
    forecast_start: date = date(2019, 5, 1),
    forecast_end: date = date(2019, 5, 31),
) -> DataFrame:
    """Return actual, naive and forecast trip counts per forecast day for each location with history.

    The naive baseline repeats the last week of history. The forecast shrinks each location's weekly
    seasonality towards the citywide pattern, with less shrinkage for high-volume locations.
    Days without trips count as zero; the history must span at least a week.
    """
    history_days = (forecast_start - history_start).days
    if history_days < 7:
        raise ValueError("the history must span at least a week")
    daily_counts = stage(
        trips.filter(F.col("trip_date").between(history_start, forecast_end))
        .dropna(subset=["pickup_location_id"])
        .groupBy("pickup_location_id", "trip_date")
        .agg(F.count("*").alias("trips"))
    )
    history = daily_counts.filter(F.col("trip_date") < forecast_start).withColumn(
        "weekday", F.weekday("trip_date")
    )
    weekday_counts = history.groupBy("pickup_location_id", "weekday").agg(
        F.expr("sum(trips) AS seen"),
        F.expr(
            f"sum(trips) FILTER (WHERE trip_date >= DATE '{forecast_start - timedelta(days=7)}') AS last_week"
        ),
    )
    city_counts = dict(history.groupBy("weekday").sum("trips").collect())
    city_shares = [
        city_counts.get(weekday, 0) / max(sum(city_counts.values()), 1)
        for weekday in range(7)
    ]
    weekday_occurrences = [
        len(range((weekday - history_start.weekday()) % 7, history_days, 7))
        for weekday in range(7)
    ]

    expected_trips = F.col("history_trips") * F.get(F.lit(city_shares), "weekday")
    location_factor = (F.zeroifnull("seen") + _PRIOR_TRIPS) / (
        expected_trips + _PRIOR_TRIPS
    )
    return (
        history.groupBy("pickup_location_id")
        .agg(F.sum("trips").alias("history_trips"))
        .selectExpr(
            "*",
            f"explode(sequence(DATE '{forecast_start}', DATE '{forecast_end}')) AS trip_date",
        )
        .withColumn("weekday", F.weekday("trip_date"))
        .join(weekday_counts, ["pickup_location_id", "weekday"], "left")
        .join(daily_counts, ["pickup_location_id", "trip_date"], "left")
        .select(
            "pickup_location_id",
            "trip_date",
            F.zeroifnull("trips").alias("actual_trips"),
            F.zeroifnull("last_week").alias("naive_trips"),
            (
                expected_trips
                * location_factor
                / F.get(F.lit(weekday_occurrences), "weekday")
            ).alias("forecast_trips"),
        )
    )
