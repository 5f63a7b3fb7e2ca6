"""Measure table size before broadcasting. Spark's estimate is based on compressed files and can be far too low."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.quoting import identifier
from tripmart.sources.scratch import has_shuffle, stage_with_metrics

# Session config key for the broadcast threshold, in uncompressed bytes.
SMALL_TABLE_SETTING = "spark.tripmart.smallTableBytes"
DEFAULT_SMALL_TABLE_BYTES = 64 * 2**20


def is_small(df: DataFrame) -> bool:
    """Check whether ``df`` is within the broadcast threshold. Triggers a job, so stage expensive inputs first."""
    return df.agg(table_bytes(df)).first()[0] <= get_small_table_threshold(
        df.sparkSession
    )


def compute_table_stats(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Return ``df`` and its ``aggregates`` by name. If its plan has a shuffle, stage it to avoid recomputation."""
    if has_shuffle(df):
        return stage_with_metrics(df, **aggregates)
    return (
        df,
        df.agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .first()
        .asDict(),
    )


def get_small_table_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes."""
    return int(spark.conf.get(SMALL_TABLE_SETTING, str(DEFAULT_SMALL_TABLE_BYTES)))


def table_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression for the uncompressed size of ``df``. Array columns must be numeric."""
    size_exprs = [f"{8 * (len(df.columns) + 1)}L"]
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            size_exprs.append(f"coalesce(octet_length({identifier(name)}), 0)")
        elif dtype.startswith("array"):
            size_exprs.append(f"8 * coalesce(array_size({identifier(name)}), 0)")
    return F.expr(f"coalesce(sum({' + '.join(size_exprs)}), 0L)")
