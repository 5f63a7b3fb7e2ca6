"""The six dimensions of the star schema, built from silver tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.times import date_key, day_name
from tripmart.operators.keys import add_row_number_single_partition, add_row_number
from tripmart.operators.versions import build_versions
from tripmart.schemas import GOLD_SCHEMAS

# Returns a dimension by table name, either read from storage or built on demand.
DimensionProvider = Callable[[str], DataFrame]

# Dimensions derived only from lookup tables.
LOOKUP_DIMENSIONS = ("dim_vendor", "dim_taxi_zone", "dim_rate_code", "dim_payment_type")
# Dimensions joined to trips for surrogate key lookup. The date key is computed and needs no join.
KEYED_DIMENSIONS = (*LOOKUP_DIMENSIONS, "dim_time_block")


def dim_date(trips: DataFrame) -> DataFrame:
    """Build the date dimension: one row per distinct ``trip_date``, with calendar attributes and ISO week."""
    date_col = "trip_date"
    return (
        trips.select(date_col)
        .dropna()
        .distinct()
        .select(
            F.col(date_col).alias("date_actual"),
            date_key(date_col).alias("date_key"),
            F.year(date_col).alias("year"),
            F.month(date_col).alias("month"),
            F.dayofmonth(date_col).alias("day"),
            day_name(date_col).alias("day_name"),
            F.weekofyear(date_col).alias("week_of_year"),
        )
    )


def dim_time_block(trips: DataFrame) -> DataFrame:
    """Build the dimension of distinct time blocks in ``trips``, with surrogate keys in alphabetical order.

    Aggregating the few blocks into a single row lets the optimizer infer that the result is small.
    """
    return (
        trips.selectExpr("sort_array(collect_set(time_block)) AS blocks")
        .selectExpr("posexplode(blocks) AS (position, time_block)")
        .selectExpr("time_block", "position + 1 AS time_block_sk")
    )


def prepare_name_changes(changes: DataFrame) -> DataFrame:
    """Rename the columns of cleaned vendor name changes to those the SCD Type 2 operators expect."""
    return changes.withColumnsRenamed(
        {"old_name": "old_value", "new_name": "new_value"}
    )


def vendor_versions(vendors: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of vendor names, without surrogate keys."""
    return build_versions(
        vendors, prepare_name_changes(changes), "vendor_id", "vendor_name"
    )


def dim_vendor(vendors: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the vendor dimension, with surrogate keys ordered by vendor id and version."""
    numbered = add_row_number(
        vendor_versions(vendors, changes), ["vendor_id", "version_no"], "vendor_sk"
    )
    return numbered.to(GOLD_SCHEMAS["dim_vendor"])


def dim_taxi_zone(zones: DataFrame) -> DataFrame:
    """Build the taxi zone dimension, with surrogate keys ordered by location id."""
    return _with_surrogate_key(zones, "dim_taxi_zone", "location_id")


def dim_rate_code(rate_codes: DataFrame) -> DataFrame:
    """Build the rate code dimension, with surrogate keys ordered by id."""
    return _with_surrogate_key(rate_codes, "dim_rate_code", "rate_code_id")


def dim_payment_type(payment_types: DataFrame) -> DataFrame:
    """Build the payment type dimension, with surrogate keys ordered by id."""
    return _with_surrogate_key(payment_types, "dim_payment_type", "payment_type_id")


def build_dimension(
    name: str, lookup: Callable[[str], DataFrame], trips: DataFrame | None = None
) -> DataFrame:
    """Build dimension ``name`` from the cleaned tables returned by ``lookup`` or from silver ``trips``."""
    builders = {
        "dim_date": lambda: dim_date(trips),
        "dim_vendor": lambda: dim_vendor(
            lookup("taxi_vendors"), lookup("vendor_name_changes")
        ),
        "dim_taxi_zone": lambda: dim_taxi_zone(lookup("taxi_zones")),
        "dim_rate_code": lambda: dim_rate_code(lookup("rate_codes")),
        "dim_payment_type": lambda: dim_payment_type(lookup("payment_types")),
        "dim_time_block": lambda: dim_time_block(trips),
    }
    return builders[name]()


def _with_surrogate_key(
    members: DataFrame, table_name: str, *order_by: str
) -> DataFrame:
    """Add a surrogate key and apply the gold schema for ``table_name``, whose first column is that key."""
    schema = GOLD_SCHEMAS[table_name]
    return add_row_number_single_partition(members, order_by, schema.names[0]).to(
        schema
    )
