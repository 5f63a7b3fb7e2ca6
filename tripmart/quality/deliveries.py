"""Check raw CSV data for schema drift, malformed lines and cast failures before cleaning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.parsing import has_content, parse, split_fields
from tripmart.operators.columns import conform_to_schema
from tripmart.schemas import (
    SOURCE_TRIP_SCHEMA,
    DOCUMENTED_TRIP_SCHEMA,
    LEGACY_TRIP_SCHEMA,
    TEXT,
    build_schema,
)
from tripmart.sources.csv_files import FILE_KEY, extract_headers

STRING_TRIP_SCHEMA = build_schema(**dict.fromkeys(SOURCE_TRIP_SCHEMA.names, TEXT))


class CastFailureError(ValueError):
    """Raised when a strict load finds a value that cannot be cast to its column's type."""


def count_cast_failures(raw_trips: DataFrame) -> DataFrame:
    """Count non-null values and cast failures per batch and trip column."""
    string_trips = conform_to_schema(
        raw_trips, build_schema(STRING_TRIP_SCHEMA, batch_id=TEXT)
    )
    struct_exprs = ", ".join(
        f"struct('{field.name}' AS column_name, '{field.dataType.simpleString()}' AS kind, {field.name} AS text)"
        for field in SOURCE_TRIP_SCHEMA
    )
    dtypes = dict.fromkeys(field.dataType for field in SOURCE_TRIP_SCHEMA)
    cast_failed = F.coalesce(
        *(
            F.when(
                F.col("kind") == dtype.simpleString(), F.isnull(parse("text", dtype))
            )
            for dtype in dtypes
        )
    )
    return (
        string_trips.selectExpr("batch_id", f"inline(array({struct_exprs}))")
        .groupBy(
            "batch_id",
            "column_name",
            F.when(cast_failed, F.col("text")).alias("failed"),
        )
        .agg(F.count("text").alias("texts"))
        .groupBy("batch_id", "column_name")
        .agg(
            F.expr("sum(texts) AS value_count"),
            F.expr("sum(if(failed IS NULL, 0, texts)) AS failed_count"),
            F.expr("min(failed) AS smallest_failed"),
        )
    )


def validate_castable(raw_trips: DataFrame) -> None:
    """Raise ``CastFailureError`` if any value cannot be cast to its column's type."""
    failures = (
        count_cast_failures(raw_trips).filter(F.col("failed_count") > 0).collect()
    )
    if failures:
        details = (
            f"{row.failed_count} in {row.column_name} of {row.batch_id}, such as {row.smallest_failed!r}"
            for row in failures
        )
        raise CastFailureError("unreadable values: " + "; ".join(details))


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Compare each file's header with the documented schema and count lines with too few or too many fields."""
    header = F.col("header")
    field_count = F.col("width")
    documented_names = F.lit(DOCUMENTED_TRIP_SCHEMA.names)
    legacy_names = F.lit(LEGACY_TRIP_SCHEMA.names)
    duplicate_names = F.filter(
        header, lambda name, index: F.array_position(header, name) <= index
    )
    headers = extract_headers(lines).select(
        *FILE_KEY,
        "header_line_no",
        F.size(header).alias("header_fields"),
        _format_name_list(F.array_except(documented_names, header)).alias(
            "missing_columns"
        ),
        _format_name_list(F.array_intersect(legacy_names, header)).alias(
            "legacy_columns"
        ),
        _format_name_list(
            F.array_except(header, F.concat(documented_names, legacy_names))
        ).alias("unknown_columns"),
        _format_name_list(duplicate_names).alias("repeated_columns"),
    )
    field_count_stats = (
        lines.filter(has_content("line_text"))
        .groupBy(*FILE_KEY, F.size(split_fields("line_text")).alias("width"))
        .agg(F.count("*").alias("lines"), F.min("line_no").alias("first_line_no"))
    )
    data_line_count = F.col("lines") - (
        F.col("first_line_no") == F.col("header_line_no")
    ).cast("int")
    return (
        headers.join(field_count_stats, list(FILE_KEY), "left")
        .groupBy(*headers.drop("header_line_no").columns)
        .agg(
            F.zeroifnull(F.sum(data_line_count)).alias("data_lines"),
            F.zeroifnull(
                F.sum(F.when(field_count < F.col("header_fields"), data_line_count))
            ).alias("short_lines"),
            F.zeroifnull(
                F.sum(F.when(field_count > F.col("header_fields"), data_line_count))
            ).alias("long_lines"),
        )
    )


def _format_name_list(names: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(names)), ",")
