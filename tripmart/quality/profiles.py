"""Profile batches to detect empty columns, extreme values and distribution drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.sources.scratch import stage

PROFILED_MEASURES = (
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "total_amount",
    "congestion_surcharge",
    "surcharge",
)
DRIFT_COLUMNS = (
    "time_block",
    "fare_category",
    "passenger_count",
    "payment_type",
    "pickup_location_id",
)


def profile_measures(
    df: DataFrame, columns: Sequence[str] = PROFILED_MEASURES
) -> DataFrame:
    """Compute row, null, zero, negative and distinct counts, plus min, max and mean, per batch and numeric column."""
    value, count = F.col("value"), F.col("count")
    count_conditions = {
        "null_count": value.isNull(),
        "zero_count": value == 0,
        "negative_count": value < 0,
    }
    return (
        _value_counts(df, columns, "double")
        .groupBy("batch_id", "column_name")
        .agg(
            F.sum(count).alias("row_count"),
            *(
                F.sum(F.when(condition, count).otherwise(0)).alias(name)
                for name, condition in count_conditions.items()
            ),
            F.count(value).alias("distinct_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            (F.sum(value * count) / F.sum(F.when(value.isNotNull(), count))).alias(
                "mean_value"
            ),
        )
    )


def compute_distribution_drift(
    trips: DataFrame, columns: Sequence[str] = DRIFT_COLUMNS
) -> DataFrame:
    """Compute the total variation distance (0 to 1) from the previous batch, per batch and column."""
    value_counts = stage(_value_counts(trips, columns, "string"))
    batch_window = Window.orderBy("batch_id")
    # One row per batch. Each batch is compared with both the previous and the next batch.
    batches = (
        value_counts.filter(F.col("column_name") == columns[0])
        .groupBy("batch_id")
        .agg(F.sum("count").alias("batch_trips"))
        .withColumns(
            {
                "before": F.lag("batch_id").over(batch_window),
                "after": F.lead("batch_id").over(batch_window),
            }
        )
    )
    comparisons = F.array(
        F.struct(
            F.col("batch_id").alias("later"),
            F.col("before").alias("earlier"),
            F.lit(1).alias("sign"),
        ),
        F.struct(
            F.col("after").alias("later"),
            F.col("batch_id").alias("earlier"),
            F.lit(-1).alias("sign"),
        ),
    )
    return (
        value_counts.join(batches, "batch_id")
        .select(
            "column_name",
            "value",
            (F.col("count") / F.col("batch_trips")).alias("share"),
            F.inline(comparisons),
        )
        .dropna(subset=["later", "earlier"])
        .groupBy("later", "earlier", "column_name", "value")
        .agg(
            F.sum(F.col("sign") * F.col("share")).alias("change"),
            F.sum("sign").alias("presence"),
        )
        .groupBy(
            F.col("later").alias("batch_id"),
            "column_name",
            F.col("earlier").alias("previous_batch_id"),
        )
        .agg(
            F.least(F.sum(F.abs("change")) / 2, F.lit(1.0)).alias("drift"),
            F.count_if(F.col("presence") > 0).alias("new_values"),
            F.count_if(F.col("presence") < 0).alias("lost_values"),
        )
    )


def _value_counts(df: DataFrame, columns: Sequence[str], common_type: str) -> DataFrame:
    """Count the occurrences of each value per batch and column in a single scan."""
    return (
        df.select("batch_id", *(F.col(name).cast(common_type) for name in columns))
        .unpivot("batch_id", list(columns), "column_name", "value")
        .groupBy("batch_id", "column_name", "value")
        .count()
    )
