"""Helpers for aligning DataFrames affected by schema drift."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tripmart.functions.parsing import parse


def conform_to_schema(
    df: DataFrame, schema: StructType, lenient: bool = True
) -> DataFrame:
    """Select and cast columns to match ``schema``, resolving names case-insensitively.

    Duplicate names resolve to the first occurrence, missing columns are null and extra columns are dropped.
    If ``lenient``, values that cannot be converted become null. Otherwise a regular cast is used,
    so invalid values fail the job under Spark's default ANSI mode.
    """
    if df.schema == schema:
        return df
    positions: dict[str, int] = {}
    for position, name in enumerate(df.columns):
        positions.setdefault(name.lower(), position)

    def cast_field(field: StructField) -> Column:
        position = positions.get(field.name.lower())
        target_type = field.dataType.simpleString()
        if position is None:
            return F.expr(f"CAST(NULL AS {target_type})")
        if lenient and isinstance(df.schema[position].dataType, StringType):
            return parse(f"_{position}", field.dataType)
        return F.expr(
            f"{'try_cast' if lenient else 'cast'}(_{position} AS {target_type})"
        )

    positional_df = df.toDF(*(f"_{position}" for position in range(len(df.columns))))
    return positional_df.select(*map(cast_field, schema)).toDF(*schema.names)


def prefix_reserved_names(names: Sequence[str], reserved: Collection[str]) -> list[str]:
    """Prefix each reserved name in ``names`` with ``delivered_``, repeating until it no longer collides."""
    result = []
    for name in names:
        if name in reserved:
            while name in reserved or name in names:
                name = f"delivered_{name}"
        result.append(name)
    return result


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union one or more DataFrames by column name. If ``fill_missing``, fill missing columns with nulls."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=fill_missing), dfs
    )
