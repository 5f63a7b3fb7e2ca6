"""Run ad hoc SQL against any table in a lakehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripmart.jobs.lakehouse import Lakehouse
from tripmart.plans.rules import STANDARD_RULES, RowRules
from tripmart.plans.silver import COLUMN_REPAIR_EXPRS
from tripmart.schemas import RAW_LOOKUP_SCHEMAS, TRIP_KEY
from tripmart.sources.views import as_views

LAYERS = ("bronze", "silver", "gold")


def read_layer_tables(lake: Lakehouse) -> dict[str, dict[str, DataFrame]]:
    """Read all tables, keyed by layer and name. Gold includes the quarantine and the data quality log."""
    return {
        "bronze": {
            "trips": lake.bronze_trips.read_merged(),
            **{
                name: lake.bronze_lookup(name).read_or_empty()
                for name in RAW_LOOKUP_SCHEMAS
            },
        },
        "silver": {
            "trips": lake.silver_trips.read(),
            "valid_trips": lake.valid_trips.read_merged(),
            **{
                name: lake.silver_lookup(name).read_or_empty()
                for name in RAW_LOOKUP_SCHEMAS
            },
        },
        "gold": {
            "quarantine_trips": lake.quarantine.read_merged(),
            "dq_log": lake.dq_log.read_merged(),
            **(lake.star().tables() if lake.gold.count() else {}),
        },
    }


def run_sql(lake: Lakehouse, query: str, default_layer: str = "gold") -> DataFrame:
    """Run ``query``, resolving tables as LAYER_NAME (e.g. ``bronze_trips``) or as NAME within ``default_layer``.

    The session's existing views are restored before returning.
    """
    layers = read_layer_tables(lake)
    qualified_tables = {
        f"{prefix}_{name}": df
        for prefix, tables in layers.items()
        for name, df in tables.items()
    }
    with as_views(lake.spark, qualified_tables | layers[default_layer]):
        return lake.spark.sql(query)


def quarantine_trace_sql(rules: RowRules = STANDARD_RULES) -> str:
    """Build SQL for each quarantined trip's vendor, its record count in typed bronze, and how many pass ``rules``."""
    key_columns = ", ".join(TRIP_KEY)
    return f"""
        WITH copies AS (
            SELECT {", ".join(f"{COLUMN_REPAIR_EXPRS.get(name, name)} AS {name}" for name in TRIP_KEY)}, loaded_at, source_file,
                ({" OR ".join(rules.violations().values())}) IS NOT TRUE AS is_sound
            FROM (SELECT *, date(pickup_datetime) AS trip_date FROM bronze_trips)
        ), traced AS (
            SELECT {key_columns}, count(*) AS copy_count, count_if(is_sound) AS sound_copies,
                min(if(is_sound, struct(loaded_at, source_file), NULL)).source_file AS sound_source_file
            FROM copies
            GROUP BY {key_columns}
            HAVING sound_copies < copy_count
        )
        SELECT {", ".join(f"held.{name}" for name in TRIP_KEY)}, held.batch_id, held.source_file, held.failed_rules,
            vendor.vendor_code, version.vendor_name, copy_count, sound_copies, sound_source_file
        FROM gold_quarantine_trips AS held
        JOIN traced ON {" AND ".join(f"held.{name} <=> traced.{name}" for name in TRIP_KEY)}
        LEFT JOIN silver_taxi_vendors AS vendor ON vendor.vendor_id = held.vendor_id
        LEFT JOIN gold_dim_vendor AS version
            ON version.vendor_id = held.vendor_id AND held.trip_date BETWEEN effective_date AND end_date"""
