"""The full data model over a directory of bronze tables, built lazily and never persisted."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.plans import dimensions
from tripmart.plans.rules import STANDARD_RULES
from tripmart.plans.silver import (
    FIRST_LOAD_MINIMAL_ORDER,
    clean_lookup,
    clean_trips,
    trip_copies,
)
from tripmart.schemas import (
    RAW_LOOKUP_SCHEMAS,
    RAW_TRIPS_SCHEMA,
    TRIP_FILE_LINES_SCHEMA,
)
from tripmart.sources.scratch import stage_with_metrics

SOURCE_SCHEMAS = {
    "raw_trips": RAW_TRIPS_SCHEMA,
    "trip_file_lines": TRIP_FILE_LINES_SCHEMA,
    **RAW_LOOKUP_SCHEMAS,
    **{f"{name}_next": schema for name, schema in RAW_LOOKUP_SCHEMAS.items()},
}


@dataclass(frozen=True)
class Mart:
    """Lazy views over ``data_dir``, which holds each source table as ``NAME.parquet``."""

    spark: SparkSession
    data_dir: str

    def source(self, name: str) -> DataFrame:
        """Read a source table without transforming it."""
        return self.spark.read.schema(SOURCE_SCHEMAS[name]).parquet(
            f"{self.data_dir}/{name}.parquet"
        )

    def lookup(self, name: str) -> DataFrame:
        """Read and clean a lookup table."""
        return clean_lookup(name, self.source(name))

    def dimension(self, name: str) -> DataFrame:
        """Build a dimension. Duplicates share a pickup time, so dates and time blocks skip trip deduplication."""
        return dimensions.build_dimension(name, self.lookup, self.trip_copies)

    @cached_property
    def raw_lookups(self) -> dict[str, DataFrame]:
        """The five raw lookup tables, keyed by name."""
        return {name: self.source(name) for name in RAW_LOOKUP_SCHEMAS}

    @cached_property
    def next_lookups(self) -> dict[str, DataFrame]:
        """The next snapshot of the five lookup tables, with the same keys as ``raw_lookups``."""
        return {name: self.source(f"{name}_next") for name in RAW_LOOKUP_SCHEMAS}

    @cached_property
    def raw_trips(self) -> DataFrame:
        """The raw trip rows."""
        return self.source("raw_trips")

    @property
    def bronze_tables(self) -> dict[str, DataFrame]:
        """The raw trips and the five raw lookup tables, keyed by name."""
        return {"trips": self.raw_trips, **self.raw_lookups}

    @cached_property
    def batch_ids(self) -> list[str]:
        """All batch ids, in ascending order."""
        return sorted(
            row.batch_id
            for row in self.raw_trips.select("batch_id").distinct().collect()
        )

    @cached_property
    def trip_copies(self) -> DataFrame:
        """All raw trip rows in the silver schema, including duplicates. Requires no shuffle."""
        return trip_copies(self.raw_trips)

    @cached_property
    def silver_trips(self) -> DataFrame:
        """The cleaned trips, deduplicated to the earliest loaded record of each."""
        return clean_trips(self.raw_trips)

    @cached_property
    def valid_trips(self) -> DataFrame:
        """The silver trips that pass every row-level rule."""
        return STANDARD_RULES.passing(self.silver_trips)

    @cached_property
    def lean_silver_trips(self) -> DataFrame:
        """The silver trips without ``batch_id`` and ``source_file``, to reduce shuffle size."""
        return clean_trips(self.raw_trips, prefer=FIRST_LOAD_MINIMAL_ORDER)

    @cached_property
    def lean_valid_trips(self) -> DataFrame:
        """The valid trips without ``batch_id`` and ``source_file``."""
        return STANDARD_RULES.passing(self.lean_silver_trips)

    def newest_valid_trips(self, min_trips: int) -> DataFrame:
        """Return all valid trips from enough recent dates to reach ``min_trips``, without deduplicating the rest.

        Duplicates share a trip date, so the cutoff is estimated from valid row counts before deduplication.
        It moves earlier for as long as duplicates and invalid first-loaded records leave too few trips.
        """
        daily_counts = (
            STANDARD_RULES.passing(self.trip_copies)
            .groupBy("trip_date")
            .count()
            .dropna()
            .collect()
        )
        cumulative_rows, target_rows = 0, 2 * min_trips
        for trip_date, row_count in sorted(daily_counts, reverse=True):
            cumulative_rows += row_count
            if cumulative_rows >= target_rows:
                recent_trips = self.raw_trips.filter(
                    f"pickup_datetime >= TIMESTAMP_NTZ '{trip_date}'"
                )
                valid_trips = STANDARD_RULES.passing(
                    clean_trips(recent_trips, prefer=FIRST_LOAD_MINIMAL_ORDER)
                )
                staged_trips, metrics = stage_with_metrics(
                    valid_trips, trips=F.count("*")
                )
                if metrics["trips"] >= min_trips:
                    return staged_trips
                target_rows = 2 * cumulative_rows
        return self.lean_valid_trips

    @cached_property
    def zones(self) -> DataFrame:
        """The cleaned zones, for reports that need names but no surrogate keys."""
        return self.lookup("taxi_zones")

    @cached_property
    def vendor_versions(self) -> DataFrame:
        """The vendor history, for reports that need names but no surrogate keys."""
        return dimensions.vendor_versions(
            self.lookup("taxi_vendors"), self.lookup("vendor_name_changes")
        )
