"""Standalone queries that each build one silver or gold table from a directory of bronze tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.plans import dimensions, facts
from tripmart.plans.mart import Mart
from tripmart.plans.silver import FIRST_BATCH_ORDER, clean_trips
from tripmart.schemas import SOURCE_TRIP_SCHEMA
from tripmart.sources.csv_files import parse_csv_lines


def silver_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's earliest loaded record, with legacy columns merged and date, duration and bands added."""
    return Mart(spark, data_dir).silver_trips


def silver_trips_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver trips from CSV lines, tolerating schema drift. Values that fail to cast become null."""
    raw_trips = parse_csv_lines(
        Mart(spark, data_dir).source("trip_file_lines"), SOURCE_TRIP_SCHEMA.names
    )
    return clean_trips(raw_trips, prefer=FIRST_BATCH_ORDER)


def silver_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned row per vendor."""
    return Mart(spark, data_dir).lookup("taxi_vendors")


def silver_vendor_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned name change per vendor and change date."""
    return Mart(spark, data_dir).lookup("vendor_name_changes")


def clean_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned row per location, with its zone and borough."""
    return Mart(spark, data_dir).zones


def clean_rate_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned row per rate code."""
    return Mart(spark, data_dir).lookup("rate_codes")


def clean_payment_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned row per payment type."""
    return Mart(spark, data_dir).lookup("payment_types")


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from trip pickup dates."""
    return Mart(spark, data_dir).dimension("dim_date")


def dim_time_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time block dimension from trip pickup times."""
    return Mart(spark, data_dir).dimension("dim_time_block")


def dim_vendor_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 vendor dimension, with effective dates and a surrogate key for each name version."""
    mart = Mart(spark, data_dir)
    return dimensions.dim_vendor(
        mart.lookup("taxi_vendors"), mart.lookup("vendor_name_changes")
    )


def dim_taxi_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned zones with surrogate keys."""
    return dimensions.dim_taxi_zone(Mart(spark, data_dir).zones)


def dim_rate_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned rate codes with surrogate keys."""
    return dimensions.dim_rate_code(Mart(spark, data_dir).lookup("rate_codes"))


def dim_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned payment types with surrogate keys."""
    return dimensions.dim_payment_type(Mart(spark, data_dir).lookup("payment_types"))


def fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one fact row per silver trip, valid or not, keyed to the vendor version as of the trip date."""
    mart = Mart(spark, data_dir)
    return facts.fact_trips(mart.lean_silver_trips, mart.dimension, mart.trip_copies)


def daily_zone_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate silver trip count and revenue by day and pickup location."""
    return facts.daily_zone_summary(Mart(spark, data_dir).lean_silver_trips)


def trips_denormalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid trips with vendor, zone, rate code and payment type names."""
    mart = Mart(spark, data_dir)
    return facts.denormalize(mart.lean_valid_trips, mart.dimension)
