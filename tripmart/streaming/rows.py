"""Stateless, row-level streaming jobs: ingestion, routing and enrichment."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tripmart.functions.money import rounded_sum
from tripmart.functions.times import date_key, utc_now
from tripmart.parallel import run_parallel
from tripmart.plans.enrich import with_both_zones, with_vendor
from tripmart.plans.rules import STANDARD_RULES, RowRules
from tripmart.plans.silver import trip_copies
from tripmart.schemas import (
    BIGINT,
    DOUBLE,
    INT,
    LEGACY_TRIP_SCHEMA,
    QUARANTINE_METADATA_SCHEMA,
    RAW_TRIPS_SCHEMA,
    TEXT,
    TIMESTAMP_NTZ,
    build_schema,
)
from tripmart.sources.tables import Table
from tripmart.streaming.feed import IncrementalJob

LIVE_FACTS_SCHEMA = build_schema(
    batch_id=TEXT,
    pickup_datetime=TIMESTAMP_NTZ,
    dropoff_datetime=TIMESTAMP_NTZ,
    date_key=INT,
    vendor_sk=BIGINT,
    vendor_name=TEXT,
    pickup_zone_sk=INT,
    dropoff_zone_sk=INT,
    total_amount=DOUBLE,
)


def append_to_bronze(
    stream_df: DataFrame, bronze_table: Table, checkpoint_dir: str
) -> DataStreamWriter:
    """Return a writer that appends rows unchanged. The file sink's commit log ensures exactly-once writes."""
    writer = stream_df.writeStream.format("parquet").partitionBy(bronze_table.partition)
    return writer.options(path=bronze_table.path, checkpointLocation=checkpoint_dir)


def summarize_files(bronze_df: DataFrame) -> DataFrame:
    """Return the row count, legacy-schema row count, total amount and latest load time per source file."""
    return bronze_df.groupBy("batch_id", "source_file").agg(
        F.count("*").alias("row_count"),
        F.count(F.coalesce(*LEGACY_TRIP_SCHEMA.names)).alias("legacy_rows"),
        rounded_sum("total_amount").alias("total_amount"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


@dataclass(frozen=True)
class QuarantineRouter(IncrementalJob):
    """Route each raw row, including duplicates, to the good table or the quarantine table."""

    rules: RowRules = STANDARD_RULES

    @property
    def good(self) -> Table:
        """The table of rows that pass all validation rules."""
        return Table(
            self.spark,
            f"{self.root}/good",
            build_schema(RAW_TRIPS_SCHEMA, increment=BIGINT),
            "increment",
        )

    @property
    def quarantine(self) -> Table:
        """The table of invalid rows, with their failed rules and quarantine timestamp."""
        schema = build_schema(
            RAW_TRIPS_SCHEMA, QUARANTINE_METADATA_SCHEMA, increment=BIGINT
        )
        return Table(self.spark, f"{self.root}/quarantine", schema, "increment")

    def add(self, batch_df: DataFrame, micro_batch_id: int) -> None:
        """Write the micro-batch to its own partition in each table. A retry overwrites those partitions."""
        trips_df = batch_df.withColumns(
            {
                "trip_date": F.col("pickup_datetime").cast("date"),
                "increment": F.lit(micro_batch_id),
            }
        )
        run_parallel(
            self.spark,
            lambda: self.good.replace_partitions(self.rules.passing(trips_df)),
            lambda: self.quarantine.replace_partitions(
                self.rules.quarantined(trips_df, utc_now())
            ),
        )

    def daily_counts(self) -> DataFrame:
        """Count stored rows by source batch, load date, combination of failed rules and destination table."""
        valid_df = self.good.read_or_empty().withColumns(
            {"failed_rules": F.lit(""), "destination": F.lit("GOOD")}
        )
        quarantined_df = self.quarantine.read_or_empty().withColumn(
            "destination", F.lit("QUARANTINE")
        )
        return (
            valid_df.unionByName(quarantined_df, allowMissingColumns=True)
            .groupBy(
                "batch_id",
                F.col("loaded_at").cast("date").alias("load_date"),
                "failed_rules",
                "destination",
            )
            .agg(F.count("*").alias("row_count"))
        )


@dataclass(frozen=True)
class FactEnricher(IncrementalJob):
    """Enrich valid rows with date, vendor version and zone keys, as a live feed ahead of the batch run."""

    dim_vendor: DataFrame
    dim_taxi_zone: DataFrame
    rules: RowRules = STANDARD_RULES

    def add(self, batch_df: DataFrame, micro_batch_id: int) -> None:
        """Write the enriched micro-batch to its own partition. A retry overwrites that partition."""
        self._table().replace_partitions(
            self.rules.passing(trip_copies(batch_df))
            .withColumns(
                {"date_key": date_key("trip_date"), "increment": F.lit(micro_batch_id)}
            )
            .transform(with_vendor, self.dim_vendor, "vendor_sk", "vendor_name")
            .transform(with_both_zones, self.dim_taxi_zone)
        )

    def read(self) -> DataFrame:
        """Return all enriched rows written so far."""
        return self._table().read_or_empty().drop("increment")

    def _table(self) -> Table:
        return Table(
            self.spark,
            f"{self.root}/facts",
            build_schema(LIVE_FACTS_SCHEMA, increment=BIGINT),
            "increment",
        )
