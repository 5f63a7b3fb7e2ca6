"""Deterministic deduplication by key. Results depend only on values, not on row order or partitioning.

Both operators deduplicate each input partition before the shuffle, so a key with billions of
duplicates shuffles only one row per partition. Null keys compare equal. Put the highest-cardinality
key column first: Spark sorts fastest when the first column decides most comparisons.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.quoting import identifier, quote_identifiers


def keep_first(
    rows: DataFrame, keys: Sequence[str], prefer: Sequence[str] = ()
) -> DataFrame:
    """Keep the first row per key, sorting ascending by ``prefer`` and then the other columns, nulls last."""
    order_by = ", ".join(
        f"{identifier(name)} NULLS LAST"
        for name in _dedupe_sort_columns(rows, keys, prefer) or keys
    )
    rank = F.expr(
        f"row_number() OVER (PARTITION BY {quote_identifiers(keys)} ORDER BY {order_by})"
    )
    return rows.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def keep_first_and_aggregate(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """For each key, return the ``order_by`` columns of the first row in that order, plus ``aggregates`` of all rows."""
    sort_fields = ", ".join(
        f"isnull({name}), {name}" for name in map(identifier, order_by)
    )
    return (
        rows.groupBy(*keys)
        .agg(
            F.expr(f"min(struct({sort_fields})) AS _first"),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
        .selectExpr(
            *map(identifier, keys),
            *(f"_first.{identifier(name)}" for name in order_by),
            *aggregates,
        )
    )


def _dedupe_sort_columns(
    rows: DataFrame, keys: Sequence[str], prefer: Sequence[str]
) -> list[str]:
    return [*prefer, *(name for name in rows.columns if name not in (*keys, *prefer))]
