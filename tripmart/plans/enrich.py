"""Enrich trips or facts with dimension columns.

Trips carry natural keys and facts carry surrogate keys. Each function joins on whichever key is present,
so the same report works on both. The joins never fan out, and Spark prunes unused columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripmart.operators.joins import join_as_of, join_reference_table, join_lookup


def with_vendor(rows: DataFrame, dim_vendor: DataFrame, *columns: str) -> DataFrame:
    """Add ``columns`` from the vendor version in effect on the trip date."""
    if "vendor_sk" in rows.columns:
        return join_lookup(
            rows, dim_vendor.select("vendor_sk", *columns), ["vendor_sk"]
        )
    return join_as_of(rows, dim_vendor, "vendor_id", "trip_date", columns)


def with_zone(
    rows: DataFrame, dim_taxi_zone: DataFrame, end: str, how: str = "left"
) -> DataFrame:
    """Add the zone columns for ``end`` (``pickup`` or ``dropoff``), using it as the column prefix."""
    prefixed_zones = dim_taxi_zone.toDF(
        *(f"{end}_{name}" for name in dim_taxi_zone.columns)
    )
    return _join_dimension(rows, prefixed_zones, how)


def with_both_zones(
    rows: DataFrame, dim_taxi_zone: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the pickup and dropoff zone columns."""
    return with_zone(
        with_zone(rows, dim_taxi_zone, "pickup", how), dim_taxi_zone, "dropoff", how
    )


def with_borough(
    rows: DataFrame, dim_taxi_zone: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the pickup ``borough``. By default, rows with no matching pickup zone are dropped."""
    return with_zone(rows, dim_taxi_zone, "pickup", how).withColumnRenamed(
        "pickup_borough", "borough"
    )


def with_rate_code(
    rows: DataFrame, dim_rate_code: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the rate code dimension columns."""
    return _join_dimension(rows, dim_rate_code, how)


def with_payment_type(
    rows: DataFrame, dim_payment_type: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the payment type dimension columns."""
    return _join_dimension(
        rows, dim_payment_type.withColumnRenamed("payment_type_id", "payment_type"), how
    )


def with_time_block(
    rows: DataFrame, dim_time_block: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the time block dimension columns."""
    return _join_dimension(rows, dim_time_block, how)


def _join_dimension(rows: DataFrame, dimension: DataFrame, how: str) -> DataFrame:
    join_keys = sorted(set(dimension.columns) & set(rows.columns))
    if len(join_keys) != 1:
        raise ValueError(
            f"rows must have exactly one of {dimension.columns} to join on, but have {join_keys}"
        )
    return join_reference_table(rows, dimension, join_keys, how)
