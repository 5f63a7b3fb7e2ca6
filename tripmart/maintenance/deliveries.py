"""Merge, replace or roll back a single batch of trips."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tripmart.functions.money import money_sum
from tripmart.jobs.lakehouse import Lakehouse, StarSchema
from tripmart.jobs.silver import refresh_batch, upsert_trips
from tripmart.jobs.validation import Verdict, reroute_changed_batches, validate_batches
from tripmart.operators.joins import join_one_to_one
from tripmart.operators.screens import ApproximateKeyFilter
from tripmart.parallel import run_parallel
from tripmart.plans.rules import STANDARD_RULES, RowRules
from tripmart.quality.suite import STANDARD_SUITE, Suite
from tripmart.schemas import BIGINT, DOUBLE, TEXT, TRIP_KEY, build_schema
from tripmart.sources.scratch import stage
from tripmart.sources.tables import DatePartitionedTable

MERGE_REPORT_SCHEMA = build_schema(
    batch_id=TEXT,
    rows_in=BIGINT,
    inserted=BIGINT,
    replaced=BIGINT,
    ignored=BIGINT,
    table_rows=BIGINT,
    table_revenue=DOUBLE,
)


class MergeReport(NamedTuple):
    """Row counts for a batch merge, and the silver table's totals after it."""

    batch_id: str
    rows_in: int
    inserted: int
    replaced: int
    ignored: int
    table_rows: int
    table_revenue: float | None


def merge_batch(
    silver: DatePartitionedTable, bronze: DataFrame, batch_id: str
) -> MergeReport:
    """Upsert one batch of ``bronze`` into the silver table without reading other bronze batches.

    A row is inserted if its trip is new, replaces the existing row if it takes precedence, and is
    otherwise ignored. Counts are derived from the change in the table's total and batch row counts.
    """
    in_batch = F.col("batch_id") == batch_id

    def compute_totals() -> Row:
        return (
            silver.read()
            .agg(F.count("*"), F.count_if(in_batch), money_sum("total_amount"))
            .first()
        )

    batch_df = bronze.filter(in_batch)
    rows_in, (table_rows_before, batch_rows_before, _) = run_parallel(
        silver.spark, batch_df.count, compute_totals
    )
    upsert_trips(silver, batch_df)
    table_rows, batch_rows, revenue = compute_totals()
    inserted = table_rows - table_rows_before
    upserted = batch_rows - batch_rows_before
    return MergeReport(
        batch_id,
        rows_in,
        inserted,
        upserted - inserted,
        rows_in - upserted,
        table_rows,
        revenue,
    )


def replace_batch(
    lake: Lakehouse,
    star: StarSchema,
    batch_id: str,
    corrected_df: DataFrame,
    suite: Suite = STANDARD_SUITE,
) -> Verdict:
    """Overwrite a bronze batch with ``corrected_df`` and revalidate it.

    Clears the batch's previously quarantined rows and appends to the data quality log. Trips missing
    from the correction fall back to duplicates in other batches, which are validated by the same rules.
    """
    lake.bronze_trips.replace_partitions(
        corrected_df.withColumn("batch_id", F.lit(batch_id)), including=[batch_id]
    )
    refresh_batch(lake, batch_id)
    (verdict,) = validate_batches(lake, star, [batch_id], suite)
    reroute_changed_batches(lake, suite.rules)
    return verdict


def roll_back_batch(
    lake: Lakehouse, batch_id: str, rules: RowRules = STANDARD_RULES
) -> DataFrame:
    """Delete a batch from bronze, silver and the routed trips, and return the outcome for each trip.

    A trip is ``REPLACED`` if another batch contains a duplicate of it, and otherwise ``REMOVED``.
    """
    silver = lake.silver_trips
    rolled_back = stage(
        silver.read()
        .filter(F.col("batch_id") == batch_id)
        .select(*TRIP_KEY, "trip_date", F.col("total_amount").alias("old_total_amount"))
    )
    lake.bronze_trips.empty_partition(batch_id)
    refresh_batch(lake, batch_id)
    if lake.dq_log.exists():
        reroute_changed_batches(lake, rules)

    renames = {
        name: f"new_{name}" for name in ("batch_id", "loaded_at", "total_amount")
    }
    remaining = (
        silver.read(silver.periods_of(rolled_back))
        .select(*TRIP_KEY, *renames)
        .withColumnsRenamed(renames)
    )
    outcome = (
        F.when(F.isnull("new_batch_id"), "REMOVED")
        .otherwise("REPLACED")
        .alias("outcome")
    )
    key_filter = ApproximateKeyFilter.of_repeats(
        rolled_back, TRIP_KEY, remaining
    ).staged()
    candidates, unmatched = key_filter.split(rolled_back)
    joined = join_one_to_one(
        candidates, key_filter.caught(remaining), TRIP_KEY
    ).unionByName(unmatched, allowMissingColumns=True)
    return joined.select(*TRIP_KEY, "old_total_amount", outcome, *renames.values())
