"""Compute row counts and column statistics, so that a run can report on the tables it wrote."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.money import money_sum
from tripmart.functions.quoting import identifier, quote_identifiers, quote_string
from tripmart.jobs.lakehouse import Lakehouse
from tripmart.operators.columns import union_all
from tripmart.schemas import TEXT, build_schema
from tripmart.sources.records import from_records


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count and the number of rows with a null in any column."""
    return union_all(
        df.selectExpr(
            f"{quote_string(name)} AS table_name",
            "count(*) AS row_count",
            f"count(*) - count({quote_identifiers(df.columns)}) AS rows_with_null",
        )
        for name, df in tables.items()
    )


def describe_columns(
    tables: Mapping[str, DataFrame], count_distinct: bool = False
) -> DataFrame:
    """Return the data type, row count, non-null count and optional distinct count per table and column."""

    def build_stats_expr(table: str, column: str, data_type: str) -> str:
        fields = [
            f"{quote_string(table)} AS table_name",
            f"{quote_string(column.lower())} AS column_name",
            f"{quote_string(data_type)} AS data_type",
            "count(*) AS row_count",
            f"count({identifier(column)}) AS non_null_count",
        ]
        if count_distinct:
            fields.append(f"count(DISTINCT {identifier(column)}) AS distinct_count")
        return f"struct({', '.join(fields)})"

    stats_df = union_all(
        df.selectExpr(
            f"array({', '.join(build_stats_expr(name, *column) for column in df.dtypes)}) AS described"
        )
        for name, df in tables.items()
    )
    return stats_df.selectExpr("inline(described)")


def count_batches(lake: Lakehouse, batch_ids: Sequence[str] = ()) -> DataFrame:
    """Return each batch's row counts by layer and valid-trip revenue. ``batch_ids`` are included even if empty."""
    layers = {
        "bronze_rows": lake.bronze_trips.read_or_empty().select("batch_id"),
        "silver_rows": lake.silver_trips.read().select("batch_id"),
        "quarantined_rows": lake.quarantine.read_or_empty().select("batch_id"),
        "good_rows": lake.valid_trips.read_or_empty().select(
            "batch_id", "total_amount"
        ),
        "log_rows": lake.dq_log.read_or_empty().select("batch_id"),
    }
    expected_df = from_records(lake.spark, zip(batch_ids), build_schema(batch_id=TEXT))
    tagged_dfs = (df.withColumn("layer", F.lit(layer)) for layer, df in layers.items())
    combined_df = union_all([expected_df, *tagged_dfs], fill_missing=True)
    return combined_df.groupBy("batch_id").agg(
        *(F.count_if(F.col("layer") == layer).alias(layer) for layer in layers),
        money_sum("total_amount").alias("good_revenue"),
    )
