"""Manage the file layout of trip tables: incremental partition exports and small-file compaction."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.bands import first_matching_label
from tripmart.functions.hashing import checksum
from tripmart.functions.money import money_sum
from tripmart.operators.joins import join_one_to_one
from tripmart.parallel import run_parallel
from tripmart.plans.silver import SORT_KEY
from tripmart.sources import files
from tripmart.sources.releases import BlueGreenTable
from tripmart.sources.scratch import stage
from tripmart.sources.tables import Table, rebalance_by, isin_null_safe

TARGET_FILE_BYTES = 128 * 2**20


def export_changed_partitions(source_df: DataFrame, export: Table) -> DataFrame:
    """Sync a partitioned ``export`` with ``source_df``, writing only the partitions that differ.

    Source rows must be distinct. Partitions are compared by row count and checksum, so updated values
    are also detected. Returns each partition's row count before and after, and its ``export_action``:
    ``NEW``, ``UNCHANGED``, ``REWRITTEN`` or ``REMOVED``.
    """
    partition_col = export.partition

    def compute_partition_stats(df: DataFrame, suffix: str) -> DataFrame:
        return df.groupBy(partition_col).agg(
            F.count("*").alias(f"rows_{suffix}"),
            checksum(export.schema.names).alias(f"checksum_{suffix}"),
        )

    actions = {
        "NEW": "rows_before IS NULL",
        "REMOVED": "rows_wanted IS NULL",
        "UNCHANGED": "rows_before = rows_wanted AND checksum_before = checksum_wanted",
    }
    existing_stats = compute_partition_stats(export.read_or_empty(), "before")
    compared = join_one_to_one(
        compute_partition_stats(source_df, "wanted"),
        existing_stats,
        [partition_col],
        "full",
    )
    plan = stage(
        compared.select(
            partition_col,
            "rows_before",
            first_matching_label(actions, "REWRITTEN").alias("export_action"),
        )
    )

    changed = [
        row[partition_col]
        for row in plan.filter(F.col("export_action") != "UNCHANGED").collect()
    ]
    if changed:
        export.replace_partitions(
            rebalance_by(
                source_df.filter(isin_null_safe(F.col(partition_col), changed)),
                partition_col,
            ),
            changed,
        )

    return join_one_to_one(
        plan, compute_partition_stats(export.read_or_empty(), "after"), [partition_col]
    ).select(
        partition_col,
        *(F.zeroifnull(name).alias(name) for name in ("rows_before", "rows_after")),
        "export_action",
    )


def compact_by_date(
    source: Table, target: BlueGreenTable, target_file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact trips into files of roughly the target size, each covering a contiguous time range.

    Date filters can then skip most files using Parquet statistics. Range partitioning includes the full
    trip key, so a skewed date spans several files. The output is published only if row counts match.
    """
    trips = source.read()
    sort_cols = ("trip_date", *SORT_KEY)
    total_bytes = files.size_in_bytes(source.spark, source.path)
    file_count = max(1, math.ceil(total_bytes / target_file_bytes))
    with target.release() as release_dir:
        compacted = target.table_in(release_dir)
        compacted.overwrite(
            trips.repartitionByRange(file_count, *sort_cols).sortWithinPartitions(
                *sort_cols
            )
        )
        expected_count, written_count = run_parallel(
            source.spark, trips.count, compacted.read().count
        )
        if written_count != expected_count:
            raise RuntimeError(
                f"compaction wrote {written_count} of {expected_count} rows"
            )


def summarize_monthly_storage(trips: DataFrame) -> DataFrame:
    """Return the date range, trip count, revenue and file count per month of file-backed ``trips``."""
    return trips.groupBy(F.trunc("trip_date", "month").alias("trip_month")).agg(
        F.min("trip_date").alias("first_date"),
        F.max("trip_date").alias("last_date"),
        F.count("*").alias("trip_count"),
        money_sum("total_amount").alias("total_revenue"),
        F.count_distinct("_metadata.file_path").alias("files"),
    )
