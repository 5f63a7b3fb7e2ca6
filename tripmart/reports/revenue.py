"""Revenue reports by vendor version, by month with subtotals, and over rolling 7-day windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.money import money_sum, rounded_sum
from tripmart.plans.enrich import with_borough, with_payment_type, with_vendor


def revenue_by_vendor_version(trips: DataFrame, versions: DataFrame) -> DataFrame:
    """Aggregate trips and revenue per vendor version, with the vendor's current name and total revenue."""
    version_totals = (
        with_vendor(
            trips.select("vendor_id", "trip_date", "total_amount"),
            versions,
            "version_no",
        )
        .groupBy("vendor_id", "version_no")
        .agg(
            F.count("*").alias("trip_count"),
            rounded_sum("total_amount").alias("revenue"),
            money_sum("total_amount").alias("unrounded"),
        )
    )
    return versions.join(version_totals, ["vendor_id", "version_no"], "left").select(
        "vendor_id",
        "version_no",
        "vendor_name",
        F.expr(
            "max_by(vendor_name, version_no) OVER (PARTITION BY vendor_id) AS current_name"
        ),
        F.zeroifnull("trip_count").alias("trip_count"),
        F.zeroifnull("revenue").alias("revenue"),
        F.zeroifnull(rounded_sum("unrounded", over="PARTITION BY vendor_id")).alias(
            "vendor_revenue"
        ),
    )


def revenue_rollup(
    trips: DataFrame, zones: DataFrame, payment_types: DataFrame
) -> DataFrame:
    """Roll up trips, revenue and tip rate by month, pickup borough and payment type, with subtotals.

    ``rollup_level`` is the number of columns a row is grouped by. Trips are pre-aggregated at the
    finest grain so that the rollup does not replicate each trip once per level.
    """
    group_cols = ("trip_month", "borough", "payment_type_name")
    is_tip_eligible = "tip_amount IS NOT NULL AND fare_amount > 0"
    pre_aggregated = (
        trips.withColumn("trip_month", F.trunc("trip_date", "month"))
        .transform(with_borough, zones, how="left")
        .transform(with_payment_type, payment_types)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("trips"),
            money_sum("total_amount").alias("amount"),
            money_sum(f"if({is_tip_eligible}, tip_amount, NULL)").alias("tips"),
            money_sum(f"if({is_tip_eligible}, fare_amount, NULL)").alias("fares"),
        )
    )
    return (
        pre_aggregated.rollup(*group_cols)
        .agg(
            (len(group_cols) - F.bit_count(F.grouping_id())).alias("rollup_level"),
            F.sum("trips").alias("trip_count"),
            money_sum("amount").alias("revenue"),
            F.try_divide(money_sum("tips"), money_sum("fares")).alias("tip_rate"),
        )
        .select("rollup_level", *group_cols, "trip_count", "revenue", "tip_rate")
    )


def rolling_zone_revenue(trips: DataFrame) -> DataFrame:
    """Compare revenue over the trailing 7 calendar days with the prior 7, per pickup location and day."""
    daily_totals = (
        trips.dropna(subset=["pickup_location_id", "trip_date"])
        .groupBy("pickup_location_id", "trip_date")
        .agg(
            F.count("*").alias("trips"),
            money_sum("total_amount").alias("amount"),
            F.zeroifnull(rounded_sum("total_amount")).alias("revenue"),
        )
        .withColumn("day_no", F.unix_date("trip_date"))
    )
    window_template = "PARTITION BY pickup_location_id ORDER BY day_no RANGE BETWEEN {} PRECEDING AND {} PRECEDING"
    current_window = window_template.format(6, 0)
    prior_window = window_template.format(13, 7)
    return daily_totals.select(
        "pickup_location_id",
        "trip_date",
        "revenue",
        F.expr(f"sum(trips) OVER ({current_window}) AS trips_7d"),
        F.zeroifnull(rounded_sum("amount", over=current_window)).alias("revenue_7d"),
        F.zeroifnull(rounded_sum("amount", over=prior_window)).alias(
            "prior_revenue_7d"
        ),
    ).withColumn("week_ratio", F.try_divide("revenue_7d", "prior_revenue_7d"))
