"""Approximate aggregates over raw trips. Each scans once and shuffles only bounded-size summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tripmart.functions.hashing import row_hash
from tripmart.functions.money import is_finite
from tripmart.functions.times import period_start
from tripmart.plans.enrich import with_borough
from tripmart.schemas import DATE, ROUTE_KEY, TEXT, TRIP_KEY, build_schema

DAILY_VENDOR_SKETCHES_SCHEMA = build_schema(
    trip_date=DATE, borough=TEXT, vendors=BinaryType()
)

# A HyperLogLog (HLL) sketch with 2**bits registers has a standard error of about 1.04 / sqrt(2**bits).
BATCH_SKETCH_BITS = 16
DAILY_SKETCH_BITS = 14


def estimate_fare_quantiles(
    trips: DataFrame, zones: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate p50, p90 and p99 fares per borough and time block, with a relative rank error of 1 / ``accuracy``."""
    quantiles = {"fare_p50": 0.5, "fare_p90": 0.9, "fare_p99": 0.99}
    return (
        with_borough(trips.filter(is_finite("fare_amount")), zones)
        .groupBy("borough", "time_block")
        .agg(
            F.count("*").alias("row_count"),
            F.percentile_approx(
                "fare_amount", list(quantiles.values()), accuracy
            ).alias("fares"),
        )
        .withColumns(
            {name: F.col("fares")[index] for index, name in enumerate(quantiles)}
        )
        .drop("fares")
    )


def estimate_batch_cardinalities(trips: DataFrame) -> DataFrame:
    """Estimate distinct trips, vendors and routes per batch, plus a grand total row with a null batch id."""
    inputs = {
        "approx_trips": row_hash(TRIP_KEY),
        "approx_vendors": F.col("vendor_id"),
        "approx_routes": F.when(_has_route(), F.xxhash64(*ROUTE_KEY)),
    }
    per_batch = trips.groupBy("batch_id").agg(
        F.count("*").alias("row_count"),
        *(
            F.hll_sketch_agg(column, BATCH_SKETCH_BITS).alias(name)
            for name, column in inputs.items()
        ),
    )
    overall = per_batch.agg(
        F.zeroifnull(F.sum("row_count")).alias("row_count"),
        *(F.hll_union_agg(name).alias(name) for name in inputs),
    )
    sketches = per_batch.unionByName(overall, allowMissingColumns=True)
    return sketches.withColumns({name: F.hll_sketch_estimate(name) for name in inputs})


def build_daily_vendor_sketches(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Build a mergeable HLL sketch of active vendors per day and pickup borough."""
    active = with_borough(trips.dropna(subset=["vendor_id", "trip_date"]), zones)
    return active.groupBy("trip_date", "borough").agg(
        F.hll_sketch_agg("vendor_id", DAILY_SKETCH_BITS).alias("vendors")
    )


def estimate_active_vendors(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into weekly and monthly active days and estimated active vendors per borough."""
    periods = (
        F.struct(
            F.lit(grain.upper()).alias("period_kind"),
            period_start("trip_date", grain).alias("period_start"),
        )
        for grain in ("week", "month")
    )
    return (
        sketches.select("borough", "vendors", F.inline(F.array(*periods)))
        .groupBy("period_kind", "period_start", "borough")
        .agg(
            F.count("*").cast("int").alias("active_days"),
            F.hll_sketch_estimate(F.hll_union_agg("vendors")).alias("approx_vendors"),
        )
    )


def find_frequent_routes(trips: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the routes that account for at least ``min_share`` of the rows with both location ids.

    Route cardinality is bounded by the number of zone pairs, so each task's partial counts are as
    small as a sketch would be, and the results are exact.
    """
    route_counts = (
        trips.filter(_has_route())
        .groupBy(*ROUTE_KEY)
        .agg(F.count("*").alias("approx_rows"))
    )
    with_total = route_counts.withColumn(
        "total_rows", route_counts.agg(F.sum("approx_rows")).scalar()
    )
    return with_total.filter(F.col("approx_rows") / F.col("total_rows") >= min_share)


def _has_route() -> Column:
    return (
        F.col("pickup_location_id").isNotNull()
        & F.col("dropoff_location_id").isNotNull()
    )
