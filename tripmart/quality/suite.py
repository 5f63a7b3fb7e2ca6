"""The ten standard data quality checks, evaluated for any number of batches in shared fact table scans."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.quoting import identifier, quote_string
from tripmart.operators.screens import ApproximateKeyFilter
from tripmart.plans.rules import STANDARD_RULES, RowRules
from tripmart.quality.results import (
    SPARK_ERRORS,
    CheckResult,
    is_check_error,
    get_check_status,
)
from tripmart.schemas import TEXT, TRIP_KEY, build_schema
from tripmart.sources.records import from_records
from tripmart.sources.scratch import has_shuffle

log = logging.getLogger(__name__)

# The names under which the checks are logged.
NULL_KEY_CHECKS = {
    "fact_trips_no_null_date_key": "date_key",
    "fact_trips_no_null_vendor_sk": "vendor_sk",
}
ROW_COUNT_CHECK = "fact_trips_row_count_matches_silver"
DUPLICATE_CHECK = "fact_trips_no_duplicates"
ROW_RULE_CHECKS = {
    "fact_trips_no_zero_fares": "zero_fare",
    "fact_trips_no_impossible_distance": "impossible_distance",
    "fact_trips_no_zero_passengers": "zero_passengers",
    "fact_trips_no_future_dates": "future_date",
    "fact_trips_no_negative_fares": "negative_fare",
}
CURRENT_VERSION_CHECK = "dim_vendor_scd2_has_current"
STANDARD_CHECKS = (
    *NULL_KEY_CHECKS,
    ROW_COUNT_CHECK,
    DUPLICATE_CHECK,
    *ROW_RULE_CHECKS,
    CURRENT_VERSION_CHECK,
)


@dataclass(frozen=True)
class CheckedTables:
    """Suite inputs: silver ``trips``, their derived ``facts`` (including ``batch_id``) and the vendor dimension."""

    trips: DataFrame
    facts: DataFrame
    dim_vendor: DataFrame

    def of_batch(self, batch_id: str) -> CheckedTables:
        """Return a copy with trips and facts filtered to one batch."""
        in_batch = F.col("batch_id") == batch_id
        return CheckedTables(
            self.trips.filter(in_batch), self.facts.filter(in_batch), self.dim_vendor
        )


@dataclass(frozen=True)
class Suite:
    """The standard checks and their configuration.

    ``row_checks`` maps extra check names to SQL predicates that match invalid fact rows; they are
    evaluated in the same pass. ``sql_checks`` adds full queries, which the validation job runs per
    batch against ``trips``, ``facts`` and dimensions such as ``dim_vendor``.
    """

    rules: RowRules = STANDARD_RULES
    duplicate_keys: Sequence[str] = TRIP_KEY
    row_checks: Mapping[str, str] = field(default_factory=dict)
    sql_checks: Mapping[str, str] = field(default_factory=dict)

    @property
    def names(self) -> tuple[str, ...]:
        """The names of the checks in the shared pass, in reporting order."""
        return (*STANDARD_CHECKS, *self.row_checks)

    def results(
        self,
        tables: CheckedTables,
        batches: DataFrame,
        subset: Collection[str] | None = None,
    ) -> DataFrame:
        """Return one row per check and ``batch_id`` in ``batches``, limited to the checks in ``subset`` if given."""
        names = subset or self.names
        metrics = batches.join(
            self._fact_measures(tables.facts, names), "batch_id", "left"
        )
        if ROW_COUNT_CHECK in names:
            silver_counts = tables.trips.groupBy("batch_id").agg(
                F.count("*").alias("silver_rows")
            )
            row_count_diff = F.expr(
                "abs(coalesce(fact_rows, 0) - coalesce(silver_rows, 0))"
            )
            metrics = metrics.join(silver_counts, "batch_id", "left").withColumn(
                ROW_COUNT_CHECK, row_count_diff
            )
        if CURRENT_VERSION_CHECK in names:
            missing_current_count = find_vendors_without_current_version(
                tables.dim_vendor
            ).agg(F.count("*"))
            metrics = metrics.withColumn(
                CURRENT_VERSION_CHECK, missing_current_count.scalar()
            )
        stack_args = ", ".join(
            f"{quote_string(name)}, coalesce({identifier(name)}, 0L)" for name in names
        )
        results = metrics.selectExpr(
            "batch_id",
            f"stack({len(names)}, {stack_args}) AS (test_name, result_value)",
        )
        return results.withColumn("status", get_check_status("result_value"))

    def run(
        self, tables: CheckedTables, batch_ids: Sequence[str]
    ) -> dict[str, list[CheckResult]]:
        """Run the checks and return the results by batch id.

        A check that cannot run is reported as an error only for the affected batches. Cluster and
        storage failures do not indicate a data quality problem, so they are re-raised.
        """
        results_by_batch: dict[str, list[CheckResult]] = {
            batch_id: [] for batch_id in batch_ids
        }
        for batch_id, result in self._attempt(tables, batch_ids, self.names):
            results_by_batch[batch_id].append(result)
        return results_by_batch

    def failing_facts(self, facts: DataFrame) -> DataFrame:
        """Return one row per fact row and failed row-level check, for investigating failures."""
        labels = ", ".join(
            f"if({cond}, {quote_string(name)}, NULL)"
            for name, cond in self._row_conditions().items()
        )
        return facts.withColumn(
            "test_name", F.expr(f"explode(array({labels}))")
        ).dropna(subset=["test_name"])

    def _attempt(
        self, tables: CheckedTables, batch_ids: Sequence[str], names: Sequence[str]
    ) -> Iterator[tuple[str, CheckResult]]:
        """Run the checks together. On a check error, retry per check and then per batch to isolate it."""
        batches = from_records(
            tables.facts.sparkSession, zip(batch_ids), build_schema(batch_id=TEXT)
        )
        try:
            rows = self.results(tables, batches, names).collect()
        except SPARK_ERRORS as error:
            if not is_check_error(error):
                raise
            if len(names) > 1:
                for name in names:
                    yield from self._attempt(tables, batch_ids, [name])
            elif len(batch_ids) != 1:
                for batch_id in batch_ids:
                    yield from self._attempt(
                        tables.of_batch(batch_id), [batch_id], names
                    )
            else:
                log.warning("could not run %s on %s: %s", names[0], batch_ids[0], error)
                yield batch_ids[0], CheckResult.errored(names[0])
        else:
            yield from (
                (row.batch_id, CheckResult.measured(row.test_name, row.result_value))
                for row in rows
            )

    def _row_conditions(self) -> dict[str, str]:
        """Map each row-level check name to the SQL predicate that matches failing fact rows."""
        violations = self.rules.violations()
        return {
            **{name: f"{key} IS NULL" for name, key in NULL_KEY_CHECKS.items()},
            **{name: violations[rule] for name, rule in ROW_RULE_CHECKS.items()},
            **self.row_checks,
        }

    def _fact_measures(self, facts: DataFrame, names: Collection[str]) -> DataFrame:
        """Aggregate per batch: ``fact_rows`` plus a column for each check in ``names`` that reads only facts."""
        conditions = {
            name: condition
            for name, condition in self._row_conditions().items()
            if name in names
        }
        conditions["fact_rows"] = "TRUE"
        counts = [
            F.expr(f"count_if({condition}) AS {identifier(name)}")
            for name, condition in conditions.items()
        ]
        if DUPLICATE_CHECK not in names:
            return facts.groupBy("batch_id").agg(*counts)
        if not has_shuffle(facts):
            duplicates = self._duplicate_counts(facts)
            return (
                facts.groupBy("batch_id")
                .agg(*counts)
                .join(duplicates, "batch_id", "left")
            )
        totals = [
            F.expr(f"sum({name}) AS {name}") for name in map(identifier, conditions)
        ]
        per_key = facts.groupBy("batch_id", *self.duplicate_keys).agg(*counts)
        return per_key.groupBy("batch_id").agg(
            F.expr(f"count_if(fact_rows > 1) AS {DUPLICATE_CHECK}"), *totals
        )

    def _duplicate_counts(self, facts: DataFrame) -> DataFrame:
        """Count duplicate keys per batch when facts are cheap to rescan, grouping only keys with a repeated hash."""
        keys = list(dict.fromkeys(["batch_id", *self.duplicate_keys]))
        candidates = ApproximateKeyFilter.of_repeats(facts, keys).caught(
            facts.select(*keys)
        )
        return (
            find_duplicate_groups(candidates, keys)
            .groupBy("batch_id")
            .agg(F.count("*").alias(DUPLICATE_CHECK))
        )


STANDARD_SUITE = Suite()


def find_vendors_without_current_version(dim_vendor: DataFrame) -> DataFrame:
    """Return the ids of vendors with no current SCD2 version."""
    current_counts = dim_vendor.groupBy("vendor_id").agg(
        F.count_if(F.col("is_current") == 1).alias("open_versions")
    )
    return current_counts.filter(F.col("open_versions") == 0).select("vendor_id")


def find_duplicate_groups(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the values of ``keys`` that occur in more than one fact row, with their ``trip_count``."""
    return (
        facts.groupBy(*keys)
        .agg(F.count("*").alias("trip_count"))
        .filter(F.col("trip_count") > 1)
    )
