"""Preview the changes in a new snapshot of the lookup tables before it replaces the current one."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.bands import first_matching_label
from tripmart.operators.columns import union_all
from tripmart.operators.joins import join_one_to_one
from tripmart.plans.silver import LOOKUP_CLEANING_SPECS, clean_lookup

_DIFF_COLUMNS = (
    "table_name",
    "id_value",
    "change_date",
    "change_type",
    "changed_columns",
)

# References from trips to lookups: (lookup table, id expression, date expression or null if not date-dependent).
_LOOKUP_REFERENCES = (
    ("taxi_vendors", "vendor_id", "date(NULL)"),
    ("vendor_name_changes", "vendor_id", "trip_date"),
    ("taxi_zones", "pickup_location_id", "date(NULL)"),
    ("taxi_zones", "nullif(dropoff_location_id, pickup_location_id)", "date(NULL)"),
    ("rate_codes", "rate_code_id", "date(NULL)"),
    ("payment_types", "payment_type", "date(NULL)"),
)


def diff_lookup_snapshots(
    old: Mapping[str, DataFrame], new: Mapping[str, DataFrame], trips: DataFrame
) -> DataFrame:
    """Return rows ``ADDED``, ``REMOVED`` or ``CHANGED`` after cleaning both snapshots, with affected trip counts.

    A zone affects trips that start or end in it. A name change affects the vendor's trips on or after its date.
    """
    changes = union_all(_diff_lookup(name, old[name], new[name]) for name in old)
    stack_args = ", ".join(
        f"'{name}', {id_expr}, {date_expr}"
        for name, id_expr, date_expr in _LOOKUP_REFERENCES
    )
    reference_counts = (
        trips.selectExpr(
            f"stack({len(_LOOKUP_REFERENCES)}, {stack_args}) AS (lookup, id, day)"
        )
        .groupBy("lookup", "id", "day")
        .count()
    )
    join_condition = "lookup = table_name AND id = id_value AND (lookup != 'vendor_name_changes' OR day >= change_date)"
    grouped_changes = changes.join(
        reference_counts, F.expr(join_condition), "left"
    ).groupBy(*_DIFF_COLUMNS)
    return grouped_changes.agg(F.zeroifnull(F.sum("count")).alias("trip_count"))


def _diff_lookup(name: str, old: DataFrame, new: DataFrame) -> DataFrame:
    keys = LOOKUP_CLEANING_SPECS[name].keys
    old_clean = clean_lookup(name, old)
    new_clean = clean_lookup(name, new)
    value_columns = sorted(set(old_clean.columns) - set(keys))
    value_struct = F.struct(*value_columns)
    joined = join_one_to_one(
        old_clean.select(*keys, value_struct.alias("old")),
        new_clean.select(*keys, value_struct.alias("new")),
        keys,
        "full",
    )
    change_exprs = ", ".join(
        f"if(old.{column} <=> new.{column}, NULL, '{column}')"
        for column in value_columns
    )
    return joined.filter("NOT old <=> new").select(
        F.lit(name).alias("table_name"),
        F.col(keys[0]).alias("id_value"),
        F.expr("change_date" if "change_date" in keys else "date(NULL)").alias(
            "change_date"
        ),
        first_matching_label(
            {"ADDED": "old IS NULL", "REMOVED": "new IS NULL"}, "CHANGED"
        ).alias("change_type"),
        F.expr(
            f"if(old IS NULL OR new IS NULL, '', concat_ws(',', {change_exprs})) AS changed_columns"
        ),
    )
