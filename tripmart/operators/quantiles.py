"""Exact per-group quantiles, computed from a histogram rather than raw rows.

Each group's task processes every distinct value once, in a sort that can spill to disk. Amounts in
cents and durations in seconds have low cardinality, even in heavily skewed groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.quoting import quote_identifiers


def build_ranked_histogram(
    df: DataFrame, keys: Sequence[str], value_sql: str
) -> DataFrame:
    """Build a cumulative histogram with one row per group and distinct value of the expression ``value_sql``.

    Group the result by ``keys`` to apply ``quantile``. ``value_count`` is the group's non-null value count.
    """
    window_prefix = f"PARTITION BY {quote_identifiers(keys)} ORDER BY _value ROWS BETWEEN UNBOUNDED PRECEDING"
    return (
        df.withColumn("_value", F.expr(value_sql))
        .groupBy(*keys, "_value")
        .agg(F.count("_value").alias("_copies"))
        .selectExpr(
            "*",
            f"sum(_copies) OVER ({window_prefix} AND CURRENT ROW) AS _reached",
            f"sum(_copies) OVER ({window_prefix} AND UNBOUNDED FOLLOWING) AS value_count",
        )
    )


def quantile(probability: float) -> Column:
    """Aggregate a ranked histogram to the linearly interpolated value at position ``probability`` * (n - 1)."""
    position = f"(value_count - 1) * double({probability})"
    lower, upper = (
        f"min(_value) FILTER (WHERE _reached > {round_fn}({position}))"
        for round_fn in ("floor", "ceil")
    )
    weight = f"max({position} - floor({position}))"
    return F.expr(
        f"if({lower} = {upper}, {lower}, {lower} * (1 - {weight}) + {upper} * {weight})"
    )
