"""Count concurrent intervals with a sweep-line algorithm partitioned by hour."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.quoting import quote_identifiers


def daily_peak_overlap(
    intervals: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Return ``peak`` concurrency and its earliest time ``peak_at`` per ``keys`` and ``day`` with an interval start.

    Intervals are half-open, [start, end), and concurrency is evaluated at each day's start times.
    A running sum over an entire key would run in a single task. Instead, each hour is summed independently
    from zero and reduced to one row, which is then offset by the intervals still open from earlier hours.
    """
    keys_sql = quote_identifiers(keys)
    within_hour_window = f"OVER (PARTITION BY {keys_sql}, day, hour ORDER BY instant)"
    across_hours_window = f"OVER (PARTITION BY {keys_sql} ORDER BY day, hour)"
    # Structs compare field by field, so the minimum has the highest count at the earliest time.
    peak_agg = F.expr(
        "min(struct(-open AS negated, instant)) FILTER (WHERE open IS NOT NULL) AS top"
    )
    return (
        intervals.filter(f"{end_col} > {start_col}")
        .selectExpr(
            *keys, f"stack(2, {start_col}, 1, {end_col}, -1) AS (instant, step)"
        )
        .groupBy(*keys, "instant")
        .agg(F.expr("sum(step) AS step"), F.expr("max(step) > 0 AS has_start"))
        .selectExpr("*", "CAST(instant AS DATE) AS day", "hour(instant) AS hour")
        .selectExpr("*", f"if(has_start, sum(step) {within_hour_window}, NULL) AS open")
        .groupBy(*keys, "day", "hour")
        .agg(F.expr("sum(step) AS net"), peak_agg)
        .selectExpr(
            *keys,
            "day",
            f"sum(net) {across_hours_window} - net - top.negated AS open",
            "top.instant",
        )
        .groupBy(*keys, "day")
        .agg(peak_agg)
        .filter("top IS NOT NULL")
        .selectExpr(*keys, "day", "-top.negated AS peak", "top.instant AS peak_at")
    )
