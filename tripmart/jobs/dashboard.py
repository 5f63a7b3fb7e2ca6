"""Run the dashboard queries against the published star schema and materialize the results."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripmart.parallel import parallel_map_by_name
from tripmart.plans.enrich import with_time_block
from tripmart.reports import dashboard
from tripmart.schemas import GOLD_SCHEMAS
from tripmart.sources.tables import Table


def refresh_dashboard(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Overwrite each panel's result in ``folder/PANEL``, and return the stored results by panel name.

    The gold tables must be registered as views. All views are resolved before the first query runs, so
    every panel shows the same release.
    """
    views = {name: spark.table(name) for name in GOLD_SCHEMAS}
    facts = views["fact_trips"]
    vendors = views["dim_vendor"]
    zones = views["dim_taxi_zone"]
    panel_queries: dict[str, Callable[[], DataFrame]] = {
        "kpi_summary": lambda: dashboard.kpi_summary(facts),
        "daily_revenue": lambda: dashboard.daily_revenue(facts),
        "trips_by_borough": lambda: dashboard.trips_by_borough(facts, zones),
        "trips_by_payment_type": lambda: dashboard.trips_by_payment_type(
            facts, views["dim_payment_type"]
        ),
        "trips_by_time_block": lambda: dashboard.trips_by_time_block(
            with_time_block(facts, views["dim_time_block"])
        ),
        "trips_by_fare_category": lambda: dashboard.trips_by_fare_category(facts),
        "top_pickup_zones": lambda: dashboard.top_pickup_zones(facts, zones),
        "latest_trips": lambda: dashboard.latest_trips(facts, vendors, zones),
        "vendor_history": lambda: dashboard.vendor_history(vendors),
    }

    def materialize_panel(panel: str) -> DataFrame:
        result_df = panel_queries[panel]()
        table = Table(spark, f"{folder}/{panel}", result_df.schema)
        table.overwrite(result_df)
        return table.read()

    return parallel_map_by_name(spark, materialize_panel, panel_queries)
