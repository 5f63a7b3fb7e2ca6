"""Revalidate quarantined trips after rule thresholds change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.jobs.lakehouse import Lakehouse
from tripmart.operators.joins import join_one_to_one
from tripmart.plans.rules import RowRules
from tripmart.schemas import QUARANTINE_METADATA_SCHEMA, TRIP_KEY
from tripmart.sources.scratch import stage


def release_quarantine(lake: Lakehouse, rules: RowRules) -> DataFrame:
    """Move trips that pass ``rules`` to the valid table, and return each quarantined trip's outcome.

    Trips are appended to the valid table, unless already present, before being removed from quarantine.
    A failure between the two writes therefore loses no data, and a retry creates no duplicates. The
    ``rules`` are persisted in the lakehouse so that later runs do not quarantine the trips again.
    """
    lake.set_rules(rules)
    is_valid = F.col("failed_rules") == ""
    revalidated = stage(
        lake.quarantine.read_merged()
        .withColumnRenamed("failed_rules", "_rules_before")
        .withColumn("failed_rules", rules.failed_rules())
    )
    changed_batches = (
        revalidated.filter(F.col("failed_rules") != F.col("_rules_before"))
        .select("batch_id")
        .distinct()
    )
    batch_ids = [row.batch_id for row in changed_batches.collect()]
    if batch_ids:
        released = revalidated.filter(is_valid).drop(
            "_rules_before", *QUARANTINE_METADATA_SCHEMA.names
        )
        valid_keys = lake.valid_trips.read_partitions(batch_ids).select(*TRIP_KEY)
        already_released = join_one_to_one(
            valid_keys, released.select(*TRIP_KEY), TRIP_KEY, "left_semi"
        )
        lake.valid_trips.append(
            join_one_to_one(released, already_released, TRIP_KEY, "left_anti")
        )
        still_invalid = revalidated.filter(
            ~is_valid & F.col("batch_id").isin(batch_ids)
        ).drop("_rules_before")
        lake.quarantine.replace_partitions(still_invalid, including=batch_ids)
    return revalidated.select(
        *TRIP_KEY,
        "batch_id",
        F.col("_rules_before").alias("rules_before"),
        F.col("failed_rules").alias("rules_after"),
        F.when(is_valid, "RELEASED").otherwise("HELD").alias("outcome"),
    )
