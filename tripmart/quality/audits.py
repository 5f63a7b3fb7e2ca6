"""Trip audits: layer reconciliation, orphan foreign keys, duplicates and late-arriving data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.bands import first_matching_label
from tripmart.functions.hashing import row_hash
from tripmart.functions.money import is_finite, money_sum, rounded_net_sum
from tripmart.operators.columns import union_all
from tripmart.operators.joins import join_lookup
from tripmart.plans.rules import STANDARD_RULES, RowRules
from tripmart.plans.silver import COLUMN_REPAIR_EXPRS
from tripmart.schemas import LEGACY_COLUMN_MAPPING, TRIP_KEY, TRIP_VALUE_COLUMNS
from tripmart.sources.scratch import stage

# Maps each trip foreign key to the lookup table and column it references.
FOREIGN_KEYS = {
    "vendor_id": ("taxi_vendors", "vendor_id"),
    "pickup_location_id": ("taxi_zones", "location_id"),
    "dropoff_location_id": ("taxi_zones", "location_id"),
    "rate_code_id": ("rate_codes", "rate_code_id"),
    "payment_type": ("payment_types", "payment_type_id"),
}

# Inclusive upper bound of each delay band, in days from trip date to load date.
DELAY_UPPER_BOUNDS = {"FUTURE": -1, "ON_TIME": 1, "WEEK": 7, "MONTH": 30}


def reconcile_layers(
    bronze: DataFrame, silver: DataFrame, rules: RowRules = STANDARD_RULES
) -> DataFrame:
    """Reconcile raw, duplicate, quarantined and published row counts and amounts per source file.

    Uses a union and signed sums to avoid a join: every bronze row is added to the duplicate totals,
    and each silver row is subtracted from them and counted as quarantined or published.
    """
    columns = ["batch_id", "source_file", "total_amount"]
    classified_trips = silver.select(
        *columns,
        F.when(rules.is_broken(), "quarantined").otherwise("published").alias("fate"),
    )
    sign_exprs = {
        "raw": "if(fate = 'raw', 1, 0)",
        "duplicate": "if(fate = 'raw', 1, -1)",
        "quarantined": "if(fate = 'quarantined', 1, 0)",
        "published": "if(fate = 'published', 1, 0)",
    }
    return (
        bronze.select(*columns, F.lit("raw").alias("fate"))
        .unionByName(classified_trips)
        .groupBy("batch_id", "source_file")
        .agg(
            *(
                F.expr(f"sum({sign}) AS {status}_rows")
                for status, sign in sign_exprs.items()
            ),
            *(
                rounded_net_sum("total_amount", sign).alias(f"{status}_amount")
                for status, sign in sign_exprs.items()
            ),
        )
    )


def audit_legacy_columns(bronze: DataFrame) -> DataFrame:
    """Count rows per batch where each legacy column is set alone, matches its replacement or conflicts with it.

    Cleaning resolves conflicts silently, so this audit is where inconsistent source values are reported.
    """
    struct_exprs = ", ".join(
        f"""struct('{legacy}' AS legacy_column, '{current}' AS current_column,
            count_if({legacy} IS NOT NULL AND {current} IS NULL) AS legacy_only_rows,
            count_if({legacy} = {current}) AS agreeing_rows, count_if({legacy} != {current}) AS clashing_rows)"""
        for legacy, current in LEGACY_COLUMN_MAPPING.items()
    )
    return (
        bronze.groupBy("batch_id")
        .agg(F.expr(f"array({struct_exprs}) AS pairs"))
        .selectExpr("batch_id", "inline(pairs)")
    )


def audit_total_amounts(bronze: DataFrame) -> DataFrame:
    """Summarize, per batch, the rows whose total is at least a cent over or under the sum of their charges.

    Requires bronze data because silver drops two of the charge columns. Null charges count as zero;
    rows without a finite fare and total are skipped.
    """
    charges = (
        COLUMN_REPAIR_EXPRS["extra"],
        "mta_tax",
        "tip_amount",
        "tolls_amount",
        "congestion_surcharge",
    )
    expected_total = " + ".join(
        ["fare_amount", *(f"coalesce({charge}, 0)" for charge in charges)]
    )
    return (
        bronze.withColumn(
            "gap", F.expr(f"rint((total_amount - ({expected_total})) * 100) / 100")
        )
        .withColumn("gap", F.when(is_finite("gap"), F.col("gap")))
        .groupBy("batch_id")
        .agg(
            F.expr("count(gap) AS checked_rows"),
            F.expr("count_if(gap > 0) AS overcharged_rows"),
            F.expr("count_if(gap < 0) AS undercharged_rows"),
            money_sum("greatest(gap, 0)").alias("overcharged_amount"),
            money_sum("greatest(-gap, 0)").alias("undercharged_amount"),
        )
    )


def find_orphan_keys(trips: DataFrame, lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Find foreign key values missing from their lookup table. Null keys never match, so they are reported too."""
    referenced_keys = (
        trips.unpivot("trip_date", list(FOREIGN_KEYS), "column_name", "id_value")
        .groupBy("column_name", "id_value")
        .agg(
            F.count("*").alias("trip_count"),
            F.min("trip_date").alias("first_date"),
            F.max("trip_date").alias("last_date"),
        )
    )
    lookup_keys = union_all(
        lookups[lookup_name].select(
            F.lit(fk_column).alias("column_name"), F.col(id_column).alias("id_value")
        )
        for fk_column, (lookup_name, id_column) in FOREIGN_KEYS.items()
    )
    return referenced_keys.join(
        lookup_keys.distinct(), ["column_name", "id_value"], "left_anti"
    )


def find_duplicate_trips(trip_copies: DataFrame) -> DataFrame:
    """Find duplicated trips and count their records, batches and distinct variants.

    Most trips are unique, so a first pass shuffles only the key hashes to find candidate duplicates.
    The exact distinct counts then run on those candidates only.
    """
    hashed_trips = trip_copies.withColumn("key_hash", row_hash(TRIP_KEY))
    duplicate_hashes = stage(
        hashed_trips.groupBy("key_hash")
        .count()
        .filter(F.col("count") > 1)
        .select("key_hash")
    )
    return (
        join_lookup(hashed_trips, duplicate_hashes, ["key_hash"], how="left_semi")
        .groupBy(*TRIP_KEY)
        .agg(
            F.count("*").alias("copy_count"),
            F.count_distinct("batch_id").alias("batch_count"),
            F.count_distinct(F.struct(*TRIP_VALUE_COLUMNS)).alias("variant_count"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .filter(F.col("copy_count") > 1)
    )


def summarize_late_arrivals(trips: DataFrame) -> DataFrame:
    """Count trips and distinct trip dates per batch and delay band."""
    band_conditions = {
        "UNDATED": "delay IS NULL",
        **{band: f"delay <= {days}" for band, days in DELAY_UPPER_BOUNDS.items()},
    }
    return (
        trips.withColumn(
            "delay", F.datediff(F.col("loaded_at").cast("date"), "trip_date")
        )
        .groupBy(
            "batch_id",
            first_matching_label(band_conditions, "OLDER").alias("delay_band"),
        )
        .agg(
            F.count("*").alias("trip_count"),
            F.count_distinct("trip_date").alias("date_count"),
            F.max("delay").alias("max_delay_days"),
        )
        .withColumn(
            "batch_share",
            F.col("trip_count")
            / F.sum("trip_count").over(Window.partitionBy("batch_id")),
        )
        .select(
            "batch_id",
            "delay_band",
            "trip_count",
            "batch_share",
            "date_count",
            "max_delay_days",
        )
    )
