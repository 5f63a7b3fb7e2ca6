"""Validate batches: run the checks, log the results, route each trip, and decide whether to publish."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import replace
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tripmart.functions.hashing import checksum
from tripmart.functions.times import utc_now
from tripmart.jobs.lakehouse import Lakehouse, StarSchema
from tripmart.operators.columns import union_all
from tripmart.operators.joins import join_one_to_one
from tripmart.parallel import run_parallel
from tripmart.plans.dimensions import KEYED_DIMENSIONS
from tripmart.plans.facts import with_dimension_keys
from tripmart.plans.rules import STANDARD_RULES, RowRules
from tripmart.plans.silver import get_added_columns
from tripmart.quality.quarantine import count_trips_by_validity
from tripmart.quality.results import ERROR, FAIL, PASS, CheckResult
from tripmart.quality.sql_checks import run_sql_checks
from tripmart.quality.suite import STANDARD_SUITE, CheckedTables, Suite
from tripmart.schemas import (
    BIGINT,
    DOUBLE,
    DQ_LOG_SCHEMA,
    INT,
    QUARANTINE_METADATA_SCHEMA,
    TEXT,
    TRIP_KEY,
    build_schema,
)
from tripmart.sources.records import from_records
from tripmart.sources.scratch import has_shuffle, stage

GO = "GO"
STOP_EMPTY = "STOP_EMPTY"
STOP_ALL_BAD = "STOP_ALL_BAD"
STOP_ERROR = "STOP_ERROR"

VERDICT_SCHEMA = build_schema(
    batch_id=TEXT,
    checks_passed=INT,
    checks_failed=INT,
    failed_checks=TEXT,
    total_rows=BIGINT,
    bad_rows=BIGINT,
    good_rows=BIGINT,
    bad_pct=DOUBLE,
    decision=TEXT,
)


class Verdict(NamedTuple):
    """Validation summary and publish decision for one batch."""

    batch_id: str
    checks_passed: int
    checks_failed: int
    failed_checks: str
    total_rows: int
    bad_rows: int
    good_rows: int
    bad_pct: float | None
    decision: str


class BatchStopped(RuntimeError):
    """Raised when a batch must not be published. Its check results and quarantined rows are already saved."""

    def __init__(self, verdict: Verdict) -> None:
        super().__init__(f"{verdict.batch_id} is not published: {verdict.decision}")
        self.verdict = verdict


def validate_batches(
    lake: Lakehouse,
    star: StarSchema,
    batch_ids: Sequence[str],
    suite: Suite = STANDARD_SUITE,
    periods: Collection[date | None] | None = None,
) -> list[Verdict]:
    """Validate stored silver batches against the dimensions of ``star``, sharing scans across batches.

    Each batch is evaluated independently, using the lakehouse's thresholds if configured. Failed checks
    do not block a batch; only trips that fail a row rule are quarantined. If a check errors, nothing is
    published or removed: the batch keeps the valid and quarantined trips from its last validation, and if
    it was never validated, its valid trips are not written. ``periods`` defaults to the batches' partitions.
    """
    suite, run_time = replace(suite, rules=lake.rules(suite.rules)), utc_now()
    if periods is None:
        periods = lake.silver_trips.periods_of(
            _filter_by_batch(_read_all_trip_keys(lake), batch_ids)
        )
    trips = _filter_by_batch(lake.silver_trips.read(periods), batch_ids)
    verdicts, results_by_batch = _evaluate_batches(trips, star, batch_ids, suite)

    errored_batches = {
        verdict.batch_id for verdict in verdicts if verdict.decision == STOP_ERROR
    }
    skipped_batches = (
        errored_batches & set(_get_validated_batches(lake))
        if errored_batches
        else set()
    )
    lake.changes.record(periods)
    run_parallel(
        lake.spark,
        lambda: log_results(lake, results_by_batch, run_time),
        lambda: write_valid_trips(
            lake, trips, set(batch_ids) - errored_batches, suite.rules
        ),
        lambda: write_quarantine(
            lake, trips, set(batch_ids) - skipped_batches, suite.rules, run_time
        ),
    )
    return verdicts


def revalidate_good_trips(
    lake: Lakehouse, star: StarSchema, run_id: str, suite: Suite = STANDARD_SUITE
) -> Verdict:
    """Check the valid trips of all batches against new dimensions, and log the results under ``run_id``.

    Trips are not rerouted. Raises ``BatchStopped`` if a check cannot run.
    """
    trips = lake.valid_trips.read_or_empty().withColumn("batch_id", F.lit(run_id))
    (verdict,), results_by_batch = _evaluate_batches(
        trips, star, [run_id], replace(suite, rules=lake.rules(suite.rules))
    )
    log_results(lake, results_by_batch, utc_now())
    if verdict.decision == STOP_ERROR:
        raise BatchStopped(verdict)
    return verdict


def log_results(
    lake: Lakehouse,
    results_by_batch: Mapping[str, Sequence[CheckResult]],
    run_time: datetime,
    **extra_columns: Column,
) -> None:
    """Append one run's check results to the data quality log. ``extra_columns`` may extend its schema."""
    records = (
        (batch_id, *result, run_time)
        for batch_id, results in results_by_batch.items()
        for result in results
    )
    lake.dq_log.append(
        from_records(lake.spark, records, DQ_LOG_SCHEMA)
        .withColumns(extra_columns)
        .coalesce(1)
    )


def read_history(lake: Lakehouse) -> DataFrame:
    """Return the full data quality log, newest run first."""
    return lake.dq_log.read_merged().orderBy(
        F.desc("run_timestamp"), F.desc("batch_id"), "test_name"
    )


def write_valid_trips(
    lake: Lakehouse,
    trips: DataFrame,
    batch_ids: Collection[str],
    rules: RowRules = STANDARD_RULES,
) -> None:
    """Overwrite the valid trips of the given batches."""
    valid_df = rules.passing(_filter_by_batch(trips, batch_ids))
    output_df = (
        valid_df.hint("rebalance", "batch_id") if has_shuffle(valid_df) else valid_df
    )
    lake.valid_trips.replace_partitions(output_df, including=batch_ids)


def write_quarantine(
    lake: Lakehouse,
    trips: DataFrame,
    batch_ids: Collection[str],
    rules: RowRules = STANDARD_RULES,
    run_time: datetime | None = None,
) -> None:
    """Overwrite the quarantined trips of the given batches, clearing partitions that no longer have any."""
    invalid_df = rules.quarantined(
        _filter_by_batch(trips, batch_ids), run_time or utc_now()
    )
    lake.quarantine.replace_partitions(
        invalid_df.hint("rebalance", "batch_id"), including=batch_ids
    )


def route_batches(
    lake: Lakehouse,
    trips: DataFrame,
    batch_ids: Collection[str],
    rules: RowRules = STANDARD_RULES,
) -> None:
    """Overwrite both the valid and the quarantined trips of the given batches."""
    run_parallel(
        lake.spark,
        lambda: write_valid_trips(lake, trips, batch_ids, rules),
        lambda: write_quarantine(lake, trips, batch_ids, rules),
    )


def reroute_changed_batches(
    lake: Lakehouse, rules: RowRules = STANDARD_RULES
) -> list[str]:
    """Reroute validated batches whose trips have since been reassigned to or from another batch.

    Changes are detected from persisted state alone, so this also recovers from an interrupted run: in the
    partitions changed since the last reconciliation, the checksum of a batch's silver trip keys must cancel
    out that of its valid and quarantined keys. A batch whose latest validation errored gains no trips, and
    loses only those that now belong to a successfully validated batch.
    """
    periods = lake.changes.since(lake.reconciled.read().get("last_change"))
    checksums = (
        _read_all_trip_keys(lake, periods).groupBy("batch_id").agg(checksum(TRIP_KEY))
    )
    mismatched_batches = {
        batch_id for batch_id, key_checksum in checksums.collect() if key_checksum != 0
    }
    validated_batches = _get_validated_batches(lake) if mismatched_batches else {}
    successful_batches = {
        batch_id for batch_id, errored in validated_batches.items() if not errored
    }

    def read_silver_keys(batch_ids: Collection[str]) -> DataFrame:
        return _filter_by_batch(lake.silver_trips.read(), batch_ids).select(*TRIP_KEY)

    tables = (lake.valid_trips, lake.quarantine)
    if changed_batches := sorted(mismatched_batches & successful_batches):
        trips = _filter_by_batch(lake.silver_trips.read(), changed_batches)
        if pending_batches := lake.bronze_trips.partition_values() - successful_batches:
            routed_df = union_all(
                (table.read_merged() for table in tables), fill_missing=True
            )
            retained_df = join_one_to_one(
                _filter_by_batch(routed_df, changed_batches),
                read_silver_keys(pending_batches),
                TRIP_KEY,
                "left_semi",
            )
            trips = trips.unionByName(
                stage(retained_df.drop(*QUARANTINE_METADATA_SCHEMA.names)),
                allowMissingColumns=True,
            )
        lake.changes.record(lake.silver_trips.periods_of(trips))
        route_batches(lake, trips, changed_batches, lake.rules(rules))
    if (
        errored_batches := mismatched_batches
        & set(validated_batches) - successful_batches
    ):
        for table in tables:
            remaining_df = join_one_to_one(
                _filter_by_batch(table.read_merged(), errored_batches),
                read_silver_keys(successful_batches),
                TRIP_KEY,
                "left_anti",
            )
            table.replace_partitions(remaining_df, including=errored_batches)
    lake.reconciled.write({"last_change": lake.changes.last_change()})
    return changed_batches


def _filter_by_batch(trips: DataFrame, batch_ids: Collection[str]) -> DataFrame:
    return trips.filter(F.col("batch_id").isin(list(batch_ids)))


def _read_all_trip_keys(
    lake: Lakehouse, periods: Collection[date | None] | None = None
) -> DataFrame:
    """Return the batch, date and key of silver, valid and quarantined trips, optionally limited to ``periods``."""
    period_filter = (
        F.lit(True)
        if periods is None
        else lake.silver_trips.layout().contain("trip_date", periods)
    )
    routed_dfs = (
        table.read_or_empty().filter(period_filter)
        for table in (lake.valid_trips, lake.quarantine)
    )
    trip_dfs = (lake.silver_trips.read(periods), *routed_dfs)
    return union_all(df.select("batch_id", "trip_date", *TRIP_KEY) for df in trip_dfs)


def _get_validated_batches(lake: Lakehouse) -> dict[str, bool]:
    """Map each batch with at least one error-free validation run to whether its latest run errored."""
    runs = lake.dq_log.read_or_empty().groupBy("batch_id", "run_timestamp")
    errors_by_batch = runs.agg(
        F.bool_or(F.col("status") == ERROR).alias("errored")
    ).groupBy("batch_id")
    history = errors_by_batch.agg(
        F.every("errored"), F.max_by("errored", "run_timestamp")
    ).collect()
    return {
        batch_id: latest_errored
        for batch_id, all_errored, latest_errored in history
        if not all_errored
    }


def _evaluate_batches(
    trips: DataFrame, star: StarSchema, batch_ids: Sequence[str], suite: Suite
) -> tuple[list[Verdict], dict[str, list[CheckResult]]]:
    results_by_batch, counts = run_parallel(
        star.spark,
        lambda: _run_checks(trips, star, batch_ids, suite),
        lambda: {
            row.batch_id: row
            for row in count_trips_by_validity(trips, suite.rules).collect()
        },
    )
    return [
        _build_verdict(batch_id, results_by_batch[batch_id], counts.get(batch_id))
        for batch_id in batch_ids
    ], results_by_batch


def _run_checks(
    trips: DataFrame, star: StarSchema, batch_ids: Sequence[str], suite: Suite
) -> dict[str, list[CheckResult]]:
    facts = with_dimension_keys(trips.drop(*get_added_columns(trips)), star.read)
    tables = CheckedTables(trips, facts, star.read("dim_vendor"))
    results_by_batch = suite.run(tables, batch_ids)
    if suite.sql_checks:
        dimensions = {name: star.read(name) for name in KEYED_DIMENSIONS}
        for batch_id, results in results_by_batch.items():
            batch = tables.of_batch(batch_id)
            views = {"trips": batch.trips, "facts": batch.facts, **dimensions}
            results.extend(run_sql_checks(star.spark, suite.sql_checks, views))
    return results_by_batch


def _build_verdict(
    batch_id: str, results: Sequence[CheckResult], counts: Row | None
) -> Verdict:
    _, total_rows, bad_rows, good_rows, bad_pct = counts or (batch_id, 0, 0, 0, None)
    statuses = [result.status for result in results]
    failed_checks = sorted(
        result.test_name for result in results if result.status == FAIL
    )
    if ERROR in statuses:
        decision = STOP_ERROR
    elif good_rows:
        decision = GO
    else:
        decision = STOP_ALL_BAD if total_rows else STOP_EMPTY
    return Verdict(
        batch_id,
        statuses.count(PASS),
        len(failed_checks),
        ",".join(failed_checks),
        total_rows,
        bad_rows,
        good_rows,
        bad_pct,
        decision,
    )
