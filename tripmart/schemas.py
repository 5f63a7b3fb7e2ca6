"""Declared schemas of the bronze, silver and gold tables, and the column groups that jobs share."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
TIMESTAMP = TimestampType()


def build_schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases``, followed by ``columns`` as nullable fields."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def select_fields(schema: StructType, names: Iterable[str]) -> StructType:
    """Return a schema with only the fields in ``names``, in that order."""
    return StructType([schema[name] for name in names])


# Trips have no ID. These five columns form the natural key, compared with null-safe equality.
TRIP_KEY = (
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_location_id",
    "dropoff_location_id",
)
ROUTE_KEY = ("pickup_location_id", "dropoff_location_id")

# The latest valid trip date in the feed, and the default cutoff for rules and date partitioning.
MAX_TRIP_DATE = date(2019, 12, 31)

TRIP_MEASURES_SCHEMA = build_schema(
    passenger_count=INT,
    trip_distance=DOUBLE,
    fare_amount=DOUBLE,
    extra=DOUBLE,
    tip_amount=DOUBLE,
    tolls_amount=DOUBLE,
    total_amount=DOUBLE,
)

# Bronze

DOCUMENTED_TRIP_SCHEMA = build_schema(
    vendor_id=BIGINT,
    pickup_datetime=TIMESTAMP_NTZ,
    dropoff_datetime=TIMESTAMP_NTZ,
    passenger_count=INT,
    trip_distance=DOUBLE,
    pickup_location_id=BIGINT,
    dropoff_location_id=BIGINT,
    rate_code_id=BIGINT,
    payment_type=BIGINT,
    fare_amount=DOUBLE,
    extra=DOUBLE,
    mta_tax=DOUBLE,
    tip_amount=DOUBLE,
    tolls_amount=DOUBLE,
    total_amount=DOUBLE,
    congestion_surcharge=DOUBLE,
)
# Maps legacy column names in older files to their documented replacements.
LEGACY_COLUMN_MAPPING = {
    "pu_location_id": "pickup_location_id",
    "do_location_id": "dropoff_location_id",
    "surcharge": "extra",
}
LEGACY_TRIP_SCHEMA = build_schema(
    **{
        old: DOCUMENTED_TRIP_SCHEMA[new].dataType
        for old, new in LEGACY_COLUMN_MAPPING.items()
    }
)
SOURCE_TRIP_SCHEMA = build_schema(DOCUMENTED_TRIP_SCHEMA, LEGACY_TRIP_SCHEMA)
# An undocumented free-text column present in some files.
DRIVER_NOTE = "driver_note"
LINEAGE_SCHEMA = build_schema(batch_id=TEXT, loaded_at=TIMESTAMP_NTZ, source_file=TEXT)
RAW_TRIPS_SCHEMA = build_schema(SOURCE_TRIP_SCHEMA, LINEAGE_SCHEMA)
TRIP_FILE_LINES_SCHEMA = build_schema(
    source_file=TEXT, line_no=BIGINT, batch_id=TEXT, line_text=TEXT
)

RAW_LOOKUP_SCHEMAS = {
    "taxi_vendors": build_schema(vendor_id=BIGINT, vendor_name=TEXT, vendor_code=TEXT),
    "vendor_name_changes": build_schema(
        vendor_id=BIGINT,
        old_name=TEXT,
        new_name=TEXT,
        change_date=DATE,
        change_reason=TEXT,
    ),
    "taxi_zones": build_schema(location_id=BIGINT, zone_name=TEXT, borough=TEXT),
    "rate_codes": build_schema(rate_code_id=BIGINT, rate_code_name=TEXT),
    "payment_types": build_schema(payment_type_id=BIGINT, payment_type_name=TEXT),
}

# Silver

_DROPPED_COLUMNS = ("mta_tax", "congestion_surcharge")
_RETAINED_TRIP_SCHEMA = StructType(
    [field for field in DOCUMENTED_TRIP_SCHEMA if field.name not in _DROPPED_COLUMNS]
)

# Non-key columns, which can differ between duplicates of the same trip.
TRIP_VALUE_COLUMNS = tuple(
    name for name in _RETAINED_TRIP_SCHEMA.names if name not in TRIP_KEY
)

CONFORMED_TRIP_SCHEMA = build_schema(_RETAINED_TRIP_SCHEMA, LINEAGE_SCHEMA)
SILVER_TRIPS_SCHEMA = build_schema(
    CONFORMED_TRIP_SCHEMA,
    trip_date=DATE,
    pickup_hour=INT,
    trip_duration_min=DOUBLE,
    time_block=TEXT,
    fare_category=TEXT,
)
SILVER_LOOKUP_SCHEMAS = {
    **RAW_LOOKUP_SCHEMAS,
    "taxi_zones": build_schema(location_id=BIGINT, zone=TEXT, borough=TEXT),
}

# Gold

VENDOR_VERSIONS_SCHEMA = build_schema(
    vendor_id=BIGINT,
    version_no=INT,
    vendor_name=TEXT,
    effective_date=DATE,
    end_date=DATE,
    is_current=INT,
)

GOLD_SCHEMAS = {
    "dim_date": build_schema(
        date_actual=DATE,
        date_key=INT,
        year=INT,
        month=INT,
        day=INT,
        day_name=TEXT,
        week_of_year=INT,
    ),
    "dim_vendor": build_schema(build_schema(vendor_sk=BIGINT), VENDOR_VERSIONS_SCHEMA),
    "dim_taxi_zone": build_schema(
        zone_sk=INT, location_id=BIGINT, borough=TEXT, zone=TEXT
    ),
    "dim_rate_code": build_schema(
        rate_code_sk=INT, rate_code_id=BIGINT, rate_code_name=TEXT
    ),
    "dim_payment_type": build_schema(
        payment_type_sk=INT, payment_type_id=BIGINT, payment_type_name=TEXT
    ),
    "dim_time_block": build_schema(time_block=TEXT, time_block_sk=INT),
    "fact_trips": build_schema(
        build_schema(
            trip_fact_sk=BIGINT,
            date_key=INT,
            vendor_sk=BIGINT,
            pickup_zone_sk=INT,
            dropoff_zone_sk=INT,
            rate_code_sk=INT,
            payment_type_sk=INT,
            time_block_sk=INT,
            trip_date=DATE,
        ),
        TRIP_MEASURES_SCHEMA,
    ),
    "fact_daily_zone_summary": build_schema(
        trip_date=DATE,
        pickup_location_id=BIGINT,
        total_trips=BIGINT,
        total_revenue=DOUBLE,
    ),
}

# Audit

DQ_LOG_SCHEMA = build_schema(
    batch_id=TEXT,
    test_name=TEXT,
    result_value=BIGINT,
    status=TEXT,
    run_timestamp=TIMESTAMP_NTZ,
)
QUARANTINE_METADATA_SCHEMA = build_schema(
    failed_rules=TEXT, quarantine_reason=TEXT, quarantine_timestamp=TIMESTAMP
)
QUARANTINE_TRIPS_SCHEMA = build_schema(SILVER_TRIPS_SCHEMA, QUARANTINE_METADATA_SCHEMA)
