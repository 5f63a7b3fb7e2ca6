"""Clean bronze data: conform the schema, deduplicate by key and derive columns. Only duplicate rows are dropped."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tripmart.functions.bands import fare_category, time_block
from tripmart.functions.quoting import identifier
from tripmart.functions.times import minutes_between
from tripmart.operators.columns import prefix_reserved_names, conform_to_schema
from tripmart.operators.dedupe import keep_first
from tripmart.schemas import (
    CONFORMED_TRIP_SCHEMA,
    DRIVER_NOTE,
    QUARANTINE_TRIPS_SCHEMA,
    RAW_TRIPS_SCHEMA,
    SILVER_LOOKUP_SCHEMAS,
    TEXT,
    TRIP_KEY,
    TRIP_VALUE_COLUMNS,
    build_schema,
)

# The trip key reordered for sorting, with its highest-cardinality column first.
SORT_KEY = (
    "pickup_datetime",
    *(name for name in TRIP_KEY if name != "pickup_datetime"),
)

# Deduplication order: keep the earliest loaded record, breaking ties by the smallest values.
FIRST_LOAD_ORDER = ("loaded_at", *TRIP_VALUE_COLUMNS, "batch_id", "source_file")
# Equivalent order for records with no load time yet, since batches are loaded in ascending order.
FIRST_BATCH_ORDER = ("batch_id", *TRIP_VALUE_COLUMNS, "source_file")
# Equivalent order for consumers that need neither batch_id nor source_file, which are a third of the row size.
FIRST_LOAD_MINIMAL_ORDER = ("loaded_at", *TRIP_VALUE_COLUMNS)

# SQL expressions that merge legacy columns into their current equivalents.
COLUMN_REPAIR_EXPRS = {
    "pickup_location_id": "coalesce(pickup_location_id, pu_location_id)",
    "dropoff_location_id": "coalesce(dropoff_location_id, do_location_id)",
    "extra": "coalesce(surcharge, extra)",
}

_RESERVED_NAMES = (*QUARANTINE_TRIPS_SCHEMA.names, "period")


def conform_trips(bronze: DataFrame) -> DataFrame:
    """Conform string or typed trip rows of any layout to the current column names and types.

    Extra source columns are appended as strings, prefixed with ``delivered_`` if their name is reserved.
    """
    added_columns = sorted(
        {name.lower() for name in bronze.columns}
        - {*RAW_TRIPS_SCHEMA.names, "source_path"}
    )
    aliases = prefix_reserved_names(
        added_columns,
        [*_RESERVED_NAMES, *(name for name in added_columns if name.startswith("_"))],
    )
    return conform_to_schema(
        bronze, build_schema(RAW_TRIPS_SCHEMA, **dict.fromkeys(added_columns, TEXT))
    ).selectExpr(
        *(
            f"{COLUMN_REPAIR_EXPRS.get(name, name)} AS {name}"
            for name in CONFORMED_TRIP_SCHEMA.names
        ),
        *(
            f"{identifier(name)} AS {identifier(alias)}"
            for name, alias in zip(added_columns, aliases)
        ),
    )


def get_added_columns(trips: DataFrame) -> list[str]:
    """Return the extra source columns in conformed ``trips``, in tie-breaking order."""
    return sorted(
        set(trips.columns) - set(_RESERVED_NAMES),
        key=lambda name: (name != DRIVER_NOTE, name),
    )


def with_derived_columns(trips: DataFrame) -> DataFrame:
    """Add date, hour, duration, time block and fare category."""
    dated_trips = trips.selectExpr(
        "*",
        "CAST(pickup_datetime AS DATE) AS trip_date",
        "hour(pickup_datetime) AS pickup_hour",
    )
    return dated_trips.withColumns(
        {
            "trip_duration_min": minutes_between("pickup_datetime", "dropoff_datetime"),
            "time_block": time_block("pickup_hour"),
            "fare_category": fare_category("fare_amount"),
        }
    )


def trip_copies(bronze: DataFrame) -> DataFrame:
    """Convert bronze rows to the silver trip schema without deduplicating. Requires no shuffle."""
    return with_derived_columns(conform_trips(bronze))


def deduplicate_trips(
    trips: DataFrame, prefer: Sequence[str] = FIRST_LOAD_ORDER
) -> DataFrame:
    """Deduplicate conformed rows into silver trips in one shuffle, dropping lineage columns not in ``prefer``."""
    columns = [
        name for name in CONFORMED_TRIP_SCHEMA.names if name in (*TRIP_KEY, *prefer)
    ] + get_added_columns(trips)
    return with_derived_columns(
        keep_first(trips.selectExpr(*map(identifier, columns)), SORT_KEY, prefer)
    )


def clean_trips(
    bronze: DataFrame, prefer: Sequence[str] = FIRST_LOAD_ORDER
) -> DataFrame:
    """Conform and deduplicate bronze rows into silver trips."""
    return deduplicate_trips(conform_trips(bronze), prefer)


@dataclass(frozen=True)
class LookupCleaningSpec:
    """The key columns of a lookup table and the columns to trim and rename.

    ``grows`` marks lookups that scale with trip volume. The rest are small code tables, cleaned in one partition.
    """

    keys: tuple[str, ...]
    trimmed: tuple[str, ...]
    renamed: Mapping[str, str] = field(default_factory=dict)
    grows: bool = False


LOOKUP_CLEANING_SPECS = {
    "taxi_vendors": LookupCleaningSpec(("vendor_id",), ("vendor_name",), grows=True),
    "vendor_name_changes": LookupCleaningSpec(
        ("vendor_id", "change_date"), ("old_name", "new_name"), grows=True
    ),
    "taxi_zones": LookupCleaningSpec(
        ("location_id",), ("zone", "borough"), {"zone_name": "zone"}
    ),
    "rate_codes": LookupCleaningSpec(("rate_code_id",), ("rate_code_name",)),
    "payment_types": LookupCleaningSpec(("payment_type_id",), ("payment_type_name",)),
}


def clean_lookup(name: str, bronze: DataFrame) -> DataFrame:
    """Cast, trim and deduplicate the lookup ``name``, keeping the row that sorts first for each key."""
    spec = LOOKUP_CLEANING_SPECS[name]
    conformed = conform_to_schema(
        bronze.withColumnsRenamed(dict(spec.renamed)), SILVER_LOOKUP_SCHEMAS[name]
    )
    select_exprs = (
        f"trim({column}) AS {column}" if column in spec.trimmed else column
        for column in conformed.columns
    )
    return keep_first(
        (conformed if spec.grows else conformed.coalesce(1)).selectExpr(*select_exprs),
        spec.keys,
    )
