"""Summarize the trips quarantined by the row-level validation rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.plans.rules import STANDARD_RULES, RowRules


def summarize_quarantine(quarantined_trips: DataFrame) -> DataFrame:
    """Count quarantined trips per batch, reason and run, in total and by failed rule, newest first."""
    rule_counts = (
        F.expr(f"count_if(find_in_set('{rule}', failed_rules) > 0) AS {rule}_rows")
        for rule in STANDARD_RULES.violations()
    )
    return (
        quarantined_trips.groupBy(
            "batch_id", "quarantine_reason", "quarantine_timestamp"
        )
        .agg(F.count("*").alias("bad_rows"), *rule_counts)
        .orderBy(F.desc("quarantine_timestamp"), F.desc("batch_id"))
    )


def count_trips_by_validity(trips: DataFrame, rules: RowRules) -> DataFrame:
    """Count total, invalid and valid silver ``trips`` per batch, along with the invalid percentage."""
    total_count = F.count("*")
    invalid_count = F.count_if(rules.is_broken())
    return trips.groupBy("batch_id").agg(
        total_count.alias("total_rows"),
        invalid_count.alias("bad_rows"),
        (total_count - invalid_count).alias("good_rows"),
        _percentage(invalid_count, total_count).alias("bad_pct"),
    )


def _percentage(numerator: Column, denominator: Column) -> Column:
    """Return a percentage to two decimal places. A single division before rounding keeps ties exact, so they round up."""
    return F.round(F.try_divide(numerator * 10_000, denominator)) / 100
