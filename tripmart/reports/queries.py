"""Reports computed directly from a directory of bronze tables, without a materialized star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.plans.mart import Mart
from tripmart.reports import dashboard, demand, estimates, families, revenue, routes
from tripmart.sources.scratch import new_scratch_path
from tripmart.sources.tables import Table


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total trips, passengers and revenue, and the average fare, distance and tip."""
    return dashboard.kpi_summary(Mart(spark, data_dir).lean_valid_trips)


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per day."""
    return dashboard.daily_revenue(Mart(spark, data_dir).lean_valid_trips)


def trips_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per pickup borough."""
    mart = Mart(spark, data_dir)
    return dashboard.trips_by_borough(mart.lean_valid_trips, mart.zones)


def trips_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per payment type."""
    mart = Mart(spark, data_dir)
    return dashboard.trips_by_payment_type(
        mart.lean_valid_trips, mart.lookup("payment_types")
    )


def trips_by_time_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per time-of-day block."""
    return dashboard.trips_by_time_block(Mart(spark, data_dir).lean_valid_trips)


def trips_by_fare_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per fare category."""
    return dashboard.trips_by_fare_category(Mart(spark, data_dir).lean_valid_trips)


def top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten pickup zones by trip count."""
    mart = Mart(spark, data_dir)
    return dashboard.top_pickup_zones(mart.lean_valid_trips, mart.zones)


def vendor_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's name history."""
    return dashboard.vendor_history(Mart(spark, data_dir).vendor_versions)


def latest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most recent trips with vendor and zone names."""
    mart = Mart(spark, data_dir)
    return dashboard.latest_trips(
        mart.newest_valid_trips(dashboard.LATEST_TRIPS_LIMIT),
        mart.vendor_versions,
        mart.zones,
    )


def vendor_revenue_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips and revenue by the vendor version in effect on the trip date."""
    mart = Mart(spark, data_dir)
    return revenue.revenue_by_vendor_version(
        mart.lean_valid_trips, mart.vendor_versions
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up trips, revenue and tip rate by month, borough and payment type, with subtotals."""
    mart = Mart(spark, data_dir)
    return revenue.revenue_rollup(
        mart.lean_valid_trips, mart.zones, mart.lookup("payment_types")
    )


def zone_rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pickup location's rolling 7-day revenue with the prior 7 days."""
    return revenue.rolling_zone_revenue(Mart(spark, data_dir).lean_valid_trips)


def weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip count and average speed per borough, day of week and hour."""
    mart = Mart(spark, data_dir)
    return demand.weekday_hour_demand(mart.lean_valid_trips, mart.zones)


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak concurrent trip count per borough and day."""
    mart = Mart(spark, data_dir)
    return demand.peak_concurrent_trips(mart.lean_valid_trips, mart.zones)


def route_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip volume, revenue and typical travel time per route."""
    return routes.route_statistics(Mart(spark, data_dir).lean_valid_trips)


def top_routes_per_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five routes by trip count per pickup borough and month."""
    mart = Mart(spark, data_dir)
    return routes.top_routes_per_borough(mart.lean_valid_trips, mart.zones)


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank locations by random-walk centrality in the trip flow graph."""
    return routes.flow_rank(Mart(spark, data_dir).lean_valid_trips)


def zone_fastest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest travel times between all connected locations, including pairs with too few direct trips."""
    return routes.fastest_paths(Mart(spark, data_dir).lean_valid_trips)


def vendor_name_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vendors transitively linked by shared names, for consolidated reporting."""
    return families.build_vendor_families(Mart(spark, data_dir).vendor_versions)


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fare quantiles per borough and time block from all ingested rows."""
    mart = Mart(spark, data_dir)
    return estimates.estimate_fare_quantiles(mart.trip_copies, mart.zones)


def approx_batch_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trips, vendors and routes per batch and overall."""
    return estimates.estimate_batch_cardinalities(Mart(spark, data_dir).trip_copies)


def approx_active_vendor_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily HLL sketches of active vendors per borough, then merge them into weekly and monthly estimates."""
    mart = Mart(spark, data_dir)
    sketches = Table(
        spark,
        new_scratch_path(spark, "vendor_sketches"),
        estimates.DAILY_VENDOR_SKETCHES_SCHEMA,
    )
    sketches.overwrite(
        estimates.build_daily_vendor_sketches(mart.trip_copies, mart.zones)
    )
    return estimates.estimate_active_vendors(sketches.read())


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent routes (heavy hitters) in the raw trips."""
    return estimates.find_frequent_routes(Mart(spark, data_dir).trip_copies)
