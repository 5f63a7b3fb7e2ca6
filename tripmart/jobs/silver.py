"""Write the silver layer, as a full refresh or incrementally by batch."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.hashing import row_hash
from tripmart.jobs.lakehouse import ChangeLog, Lakehouse
from tripmart.operators.columns import union_all
from tripmart.operators.dedupe import keep_first_and_aggregate
from tripmart.operators.screens import ApproximateKeyFilter
from tripmart.parallel import parallel_map, run_parallel
from tripmart.plans.silver import (
    FIRST_LOAD_ORDER,
    SORT_KEY,
    get_added_columns,
    clean_lookup,
    deduplicate_trips,
    trip_copies,
    with_derived_columns,
)
from tripmart.schemas import RAW_LOOKUP_SCHEMAS, TRIP_KEY
from tripmart.sources.scratch import stage, stage_with_metrics
from tripmart.sources.tables import DatePartitionedTable, isin_null_safe


def build_silver(
    lake: Lakehouse, trips: DataFrame, lookups: Mapping[str, DataFrame]
) -> None:
    """Overwrite all six silver tables with the cleaned bronze ``trips`` and ``lookups``."""
    lake.changes.record()
    run_parallel(
        lake.spark,
        lambda: write_trips(lake.silver_trips, trips),
        lambda: write_lookups(lake, lookups),
    )


def write_trips(silver: DatePartitionedTable, bronze: DataFrame) -> None:
    """Overwrite silver trips with the cleaned ``bronze`` rows."""
    silver.overwrite(
        _deduplicate_by_period(silver, _read_bronze_candidates(bronze, F.lit(True))),
        gather=False,
    )


def read_bronze_lookups(lake: Lakehouse) -> dict[str, DataFrame]:
    """Return the lakehouse's bronze lookup tables, keyed by name."""
    return {name: lake.bronze_lookup(name).read() for name in RAW_LOOKUP_SCHEMAS}


def write_lookups(lake: Lakehouse, lookups: Mapping[str, DataFrame]) -> None:
    """Overwrite silver lookups with the cleaned bronze ``lookups``."""
    parallel_map(
        lake.spark,
        lambda name: lake.silver_lookup(name).overwrite(
            clean_lookup(name, lookups[name])
        ),
        lookups,
    )


def upsert_trips(
    silver: DatePartitionedTable, bronze: DataFrame, changes: ChangeLog | None = None
) -> None:
    """Upsert new bronze rows into silver trips and record the affected partitions in ``changes``.

    Existing and incoming rows are deduplicated together using the standard ordering, so merges are
    order-independent and idempotent. Only trips with duplicates are shuffled, regardless of batch size.
    New trips are appended, and a partition is rewritten only if one of its existing rows is replaced.
    """
    prepare_upsert(silver, bronze, changes)()


def prepare_upsert(
    silver: DatePartitionedTable, bronze: DataFrame, changes: ChangeLog | None = None
) -> Callable[[], None]:
    """Parse and deduplicate the rows for ``upsert_trips``, and return a callable that writes them.

    Silver is unchanged until the callable runs. In the meantime it may be read, but must not be written to.
    """
    period = F.struct(silver.period())
    incoming_df, metrics = stage_with_metrics(
        trip_copies(bronze), periods=F.collect_set(period)
    )
    periods = {day for (day,) in metrics["periods"]}
    if not periods:
        return lambda: None

    existing_df = silver.read(periods)
    duplicate_filter = ApproximateKeyFilter.of_repeats(
        incoming_df, TRIP_KEY, existing_df
    ).staged()
    incoming_matches, unique_df = duplicate_filter.split(incoming_df)
    existing_matches = duplicate_filter.caught(existing_df).withColumn(
        "_is_new", F.lit(False)
    )
    candidates = existing_matches.unionByName(
        incoming_matches.withColumn("_is_new", F.lit(True)), allowMissingColumns=True
    )
    order_by = [
        *FIRST_LOAD_ORDER,
        *get_added_columns(candidates.drop("_is_new")),
        "_is_new",
    ]
    deduped_df, metrics = stage_with_metrics(
        with_derived_columns(
            keep_first_and_aggregate(
                candidates, SORT_KEY, order_by, _unopposed=F.every("_is_new")
            )
        ),
        displacing=F.collect_set(F.when(F.expr("_is_new AND NOT _unopposed"), period)),
    )
    periods_to_rewrite = {day for (day,) in metrics["displacing"]}
    needs_rewrite = F.coalesce(
        isin_null_safe(silver.period(), periods_to_rewrite), F.lit(False)
    )

    def build_output(df: DataFrame, period_filter: Column) -> DataFrame:
        partitioned_df = silver.gathered(
            df.filter(period_filter).drop("_is_new", "_unopposed")
        )
        return partitioned_df.unionByName(
            unique_df.filter(period_filter), allowMissingColumns=True
        )

    def write() -> None:
        if changes:
            changes.record(periods)
        silver.append(build_output(deduped_df.filter("_is_new"), ~needs_rewrite))
        if periods_to_rewrite:
            _, unchanged_df = duplicate_filter.split(silver.read(periods_to_rewrite))
            silver.replace_periods(
                unchanged_df.unionByName(build_output(deduped_df, needs_rewrite))
            )

    return write


def refresh_batch(lake: Lakehouse, batch_id: str, is_new: bool = False) -> None:
    """Sync silver trips with bronze after a batch is loaded, replaced or removed.

    If ``is_new``, the batch is upserted from its own bronze partition. Otherwise the affected partitions
    are recomputed from all of bronze: silver may already contain the batch's trips, duplicates dropped
    in their favor may now take precedence, or an earlier attempt may have failed while swapping files.
    """
    silver = lake.silver_trips
    bronze = lake.bronze_trips.read_merged()
    in_batch = F.col("batch_id") == batch_id
    if is_new:
        upsert_trips(silver, bronze.filter(in_batch), lake.changes)
        return
    parsed_df = trip_copies(bronze)
    periods = silver.periods_of(
        union_all(
            df.filter(in_batch).select("trip_date") for df in (silver.read(), parsed_df)
        )
    )
    lake.changes.record(periods)
    candidates = _read_bronze_candidates(
        bronze, isin_null_safe(silver.period(), periods)
    )
    silver.replace_periods(
        _deduplicate_by_period(silver, candidates), including=periods
    )


def merge_delivery(lake: Lakehouse, batch_id: str, is_new: bool = False) -> None:
    """Refresh a batch like ``refresh_batch``, with support for resuming an interrupted run.

    If the last completed merge had identical input rows and silver's files have not changed since, skip
    the write and only record its partitions in the change log again. Any other rerun recomputes from bronze.
    """
    prepare_merge(lake, batch_id, is_new)()


def prepare_merge(
    lake: Lakehouse, batch_id: str, is_new: bool = False
) -> Callable[[], None]:
    """Prepare ``merge_delivery`` without modifying any table, and return a callable that applies the merge.

    Silver trips and the batch's bronze rows must not change until the callable runs.
    """
    if is_new:
        batch_df = lake.bronze_trips.read_merged().filter(F.col("batch_id") == batch_id)
        batch_digest, write = run_parallel(
            lake.spark,
            partial(_batch_digest, lake, batch_id),
            partial(prepare_upsert, lake.silver_trips, batch_df, lake.changes),
        )
    else:
        batch_digest, write = _batch_digest(lake, batch_id), partial(
            refresh_batch, lake, batch_id
        )

    def merge() -> None:
        last_merge = lake.last_merge.read()
        watermark = lake.changes.last_change()
        if (
            not is_new
            and last_merge.get("delivery") == batch_digest
            and last_merge["silver"] == _silver_digest(lake)
        ):
            lake.changes.record(lake.changes.since(last_merge["before"]))
            return
        write()
        lake.last_merge.write(
            {
                "delivery": batch_digest,
                "silver": _silver_digest(lake),
                "before": watermark,
            }
        )

    return merge


def _batch_digest(lake: Lakehouse, batch_id: str) -> str:
    """Hash a batch's bronze rows, ignoring order. Row hashes are summed so that duplicates do not cancel out."""
    batch_df = (
        lake.bronze_trips.read_merged()
        .filter(F.col("batch_id") == batch_id)
        .drop("source_path")
    )
    return _digest(
        [
            batch_id,
            batch_df.dtypes,
            batch_df.agg(
                F.sum(row_hash(batch_df.columns).cast("decimal(38, 0)"))
            ).first()[0],
        ]
    )


def _silver_digest(lake: Lakehouse) -> str:
    """Hash the file paths of silver trips. Every write creates new file names, so this detects changes."""
    return _digest(sorted(lake.silver_trips.read().inputFiles()))


def _digest(values: list) -> str:
    return hashlib.sha256(repr(values).encode()).hexdigest()


def _read_bronze_candidates(bronze: DataFrame, condition: Column) -> DataFrame:
    """Return the ``bronze`` trips matching ``condition``. String input is staged so that it is parsed only once."""
    candidates = trip_copies(bronze).filter(condition)
    return (
        stage(candidates)
        if ("pickup_datetime", "string") in bronze.dtypes
        else candidates
    )


def _deduplicate_by_period(
    silver: DatePartitionedTable, candidates: DataFrame
) -> DataFrame:
    """Return the first record for each trip, ready to write. Trips without duplicates skip the shuffle."""
    possible_duplicates, unique_df = (
        ApproximateKeyFilter.of_repeats(candidates, TRIP_KEY).staged().split(candidates)
    )
    return silver.gathered(deduplicate_trips(possible_duplicates)).unionByName(
        unique_df
    )
