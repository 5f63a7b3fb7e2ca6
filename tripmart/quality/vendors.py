"""Vendor audits for name change consistency and feed quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.bands import first_matching_label
from tripmart.operators.joins import join_lookup
from tripmart.plans.rules import STANDARD_RULES, RowRules
from tripmart.sources.scratch import stage


def audit_name_changes(changes: DataFrame, vendors: DataFrame) -> DataFrame:
    """Return the cleaned name changes that the dimension ignores or that conflict with the previous change."""
    window = Window.partitionBy("vendor_id").orderBy(F.asc_nulls_first("change_date"))
    has_previous_change = (
        F.col("vendor_id").isNotNull() & F.lag("change_date").over(window).isNotNull()
    )
    issues = {
        "UNKNOWN_VENDOR": "is_listed IS NULL",
        "NO_DATE": "change_date IS NULL",
        "BROKEN_CHAIN": "follows_another AND NOT old_name <=> previous_name",
        "SAME_NAME": "old_name <=> new_name",
    }
    return (
        changes.withColumns(
            {
                "follows_another": has_previous_change,
                "previous_name": F.when(
                    has_previous_change, F.lag("new_name").over(window)
                ),
            }
        )
        .join(
            vendors.select("vendor_id", F.lit(True).alias("is_listed")).distinct(),
            "vendor_id",
            "left",
        )
        .select(
            "vendor_id",
            "change_date",
            "old_name",
            "new_name",
            "previous_name",
            first_matching_label(issues).alias("issue"),
        )
        .dropna(subset=["issue"])
    )


def build_vendor_scorecard(
    bronze: DataFrame,
    silver: DataFrame,
    versions: DataFrame,
    rules: RowRules = STANDARD_RULES,
) -> DataFrame:
    """Return duplicate and invalid counts, rank by invalid trips and longest load gap per vendor id with trips."""
    load_date = F.col("loaded_at").cast("date").alias("load_date")
    is_bad = F.col("is_bad")
    # Only silver rows are validated, so a null is_bad identifies a bronze row.
    combined = bronze.select("vendor_id", load_date).unionByName(
        silver.select("vendor_id", load_date, rules.is_broken().alias("is_bad")),
        allowMissingColumns=True,
    )
    counts = {
        "raw_rows": F.count_if(is_bad.isNull()),
        "trip_count": F.count(is_bad),
        "bad_trips": F.count_if(is_bad),
    }
    previous_load = F.lag("load_date").over(
        Window.partitionBy("vendor_id").orderBy("load_date")
    )
    vendor_metrics = stage(
        combined.groupBy("vendor_id", "load_date")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .withColumn("gap", F.datediff("load_date", previous_load))
        .groupBy("vendor_id")
        .agg(
            *(F.sum(name).alias(name) for name in counts),
            F.max("gap").alias("longest_gap_days"),
        )
    )

    # Rank distinct counts instead of vendors to keep the unpartitioned window small:
    # n invalid trips produce at most about sqrt(2n) distinct counts.
    preceding_count = F.sum("count").over(Window.orderBy(F.desc("bad_trips"))) - F.col(
        "count"
    )
    ranks = (
        vendor_metrics.groupBy("bad_trips")
        .count()
        .select("bad_trips", (preceding_count + 1).alias("bad_rank"))
    )
    current_names = versions.filter(F.col("is_current") == 1).select(
        "vendor_id", "vendor_name"
    )
    return (
        join_lookup(vendor_metrics, ranks, ["bad_trips"])
        .join(current_names, "vendor_id", "left")
        .select(
            "vendor_id",
            "vendor_name",
            "raw_rows",
            "trip_count",
            (F.col("raw_rows") - F.col("trip_count")).alias("duplicate_rows"),
            "bad_trips",
            F.try_divide("bad_trips", "trip_count").alias("bad_share"),
            "bad_rank",
            "longest_gap_days",
        )
    )
