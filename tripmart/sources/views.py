"""Expose DataFrames to Spark SQL as scoped temporary views."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


@contextmanager
def as_views(spark: SparkSession, tables: Mapping[str, DataFrame]) -> Iterator[None]:
    """Register ``tables`` as temporary views within the block, restoring any shadowed views on exit."""
    shadowed = {
        name: spark.table(name) for name in tables if spark.catalog.tableExists(name)
    }
    views_to_restore = {
        name: view
        for name, view in shadowed.items()
        if spark.catalog.getTable(name).isTemporary
    }
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    try:
        yield
    finally:
        for name in tables:
            if name in views_to_restore:
                views_to_restore[name].createOrReplaceTempView(name)
            else:
                spark.catalog.dropTempView(name)
