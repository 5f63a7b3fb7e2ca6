"""Build the two fact tables of the star schema and the denormalized table for analysts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.money import money_sum
from tripmart.functions.times import date_key
from tripmart.operators.keys import with_hash_key
from tripmart.parallel import parallel_map_by_name, run_parallel
from tripmart.plans.dimensions import KEYED_DIMENSIONS, DimensionProvider
from tripmart.plans.enrich import (
    with_both_zones,
    with_payment_type,
    with_rate_code,
    with_time_block,
    with_vendor,
)
from tripmart.plans.rules import STANDARD_RULES
from tripmart.plans.silver import get_added_columns
from tripmart.schemas import GOLD_SCHEMAS, TRIP_KEY, TRIP_MEASURES_SCHEMA

SUMMARY_KEY = ("trip_date", "pickup_location_id")


def with_date_and_vendor_keys(trips: DataFrame, dim_vendor: DataFrame) -> DataFrame:
    """Add ``date_key`` and ``vendor_sk``, which depend on the trip date and are expected on every fact."""
    return with_vendor(
        trips.withColumn("date_key", date_key("trip_date")), dim_vendor, "vendor_sk"
    )


def with_dimension_keys(
    trips: DataFrame, get_dimension: DimensionProvider
) -> DataFrame:
    """Add the seven dimension keys to silver trips. Unmatched values get a null key.

    Unlike the final fact table, the result retains the batch and trip key that the quality checks need.
    """
    dimensions = parallel_map_by_name(
        trips.sparkSession, get_dimension, KEYED_DIMENSIONS
    )
    return (
        with_date_and_vendor_keys(trips, dimensions["dim_vendor"])
        .transform(with_both_zones, dimensions["dim_taxi_zone"])
        .transform(with_rate_code, dimensions["dim_rate_code"])
        .transform(with_payment_type, dimensions["dim_payment_type"])
        .transform(with_time_block, dimensions["dim_time_block"])
    )


def fact_trips(
    trips: DataFrame,
    get_dimension: DimensionProvider,
    trip_copies: DataFrame | None = None,
    other_facts: DataFrame | None = None,
) -> DataFrame:
    """Build one fact row per silver trip, with a surrogate key not already used in ``other_facts``.

    On a hash collision, valid trips take priority over invalid ones, then earlier loads over later ones,
    so neither quarantine nor a later batch changes a published key. If the deduplication of ``trips`` has
    not run yet, pass the pre-deduplication rows as ``trip_copies`` to avoid running it twice.
    """
    trips, collision_order = trips.drop(*get_added_columns(trips)), [
        STANDARD_RULES.is_broken(),
        "loaded_at",
    ]
    keyed_trips, dimensions = run_parallel(
        trips.sparkSession,
        lambda: with_hash_key(
            trips,
            TRIP_KEY,
            "trip_fact_sk",
            collision_order,
            copies=trip_copies,
            taken=other_facts,
        ),
        lambda: parallel_map_by_name(
            trips.sparkSession, get_dimension, KEYED_DIMENSIONS
        ),
    )
    return with_dimension_keys(keyed_trips, dimensions.get).to(
        GOLD_SCHEMAS["fact_trips"]
    )


def daily_zone_summary(trips: DataFrame) -> DataFrame:
    """Aggregate trip count and revenue by day and pickup location id, including ids not in the zone lookup."""
    return trips.groupBy(*SUMMARY_KEY).agg(
        F.count("*").alias("total_trips"),
        money_sum("total_amount").alias("total_revenue"),
    )


def denormalize(trips: DataFrame, get_dimension: DimensionProvider) -> DataFrame:
    """Return one row per trip, with descriptive names in place of dimension keys."""
    return (
        trips.transform(with_vendor, get_dimension("dim_vendor"), "vendor_name")
        .transform(with_both_zones, get_dimension("dim_taxi_zone"))
        .transform(with_rate_code, get_dimension("dim_rate_code"))
        .transform(with_payment_type, get_dimension("dim_payment_type"))
        .selectExpr(
            *TRIP_KEY,
            "trip_date",
            "time_block",
            "vendor_name",
            "pickup_borough",
            "pickup_zone",
            "dropoff_borough",
            "dropoff_zone",
            "rate_code_name",
            "payment_type_name",
            *TRIP_MEASURES_SCHEMA.names,
        )
    )
