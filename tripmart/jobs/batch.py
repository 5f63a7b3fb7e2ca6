"""Run the end-to-end batch pipeline, from CSV files to the serving tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from functools import partial

from tripmart.jobs import bronze, gold, silver
from tripmart.jobs.export import export_gold
from tripmart.jobs.lakehouse import Lakehouse, StarSchema
from tripmart.jobs.validation import (
    GO,
    STOP_ERROR,
    BatchStopped,
    Verdict,
    revalidate_good_trips,
    reroute_changed_batches,
    validate_batches,
)
from tripmart.jobs.warehouse import Warehouse
from tripmart.parallel import run_parallel
from tripmart.plans.dimensions import KEYED_DIMENSIONS, LOOKUP_DIMENSIONS
from tripmart.quality.suite import STANDARD_SUITE, Suite
from tripmart.sources.scratch import staging_scope

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BatchJob:
    """The batch pipeline for one lakehouse, export folder and warehouse.

    The job is stateless. To recover from a failure or load a corrected delivery, reprocess the batch.
    ``strict`` and ``backdate`` are passed to ``bronze.ingest_trips``. ``on_step`` is a monitoring callback
    that receives the name of each completed step.
    """

    lake: Lakehouse
    export_folder: str
    warehouse: Warehouse
    suite: Suite = STANDARD_SUITE
    strict: bool = False
    backdate: bool = False
    on_step: Callable[[str], None] = log.info

    @classmethod
    def beside(cls, lake: Lakehouse) -> BatchJob:
        """Create a job whose export folder and warehouse are under the lakehouse root."""
        return cls(
            lake, f"{lake.root}/export", Warehouse(lake.spark, f"{lake.root}/warehouse")
        )

    def process(
        self, batch_id: str, trips_folder: str, lookups_folder: str | None = None
    ) -> Verdict:
        """Ingest, clean, model, validate, export and serve one batch.

        If ``lookups_folder`` is omitted, the previously loaded lookups are used. If the batch has no valid
        trips or a check cannot run, raises ``BatchStopped`` and leaves gold, the export and the
        warehouse unchanged.
        """
        (verdict,) = self.catch_up({batch_id: trips_folder}, lookups_folder)
        if verdict.decision != GO:
            raise BatchStopped(verdict)
        return verdict

    def catch_up(
        self,
        trips_folders: Mapping[str, str],
        lookups_folders: str | Mapping[str, str] | None = None,
    ) -> list[Verdict]:
        """Process a backlog of folders in ascending batch id order, continuing past rejected batches.

        Each batch runs through the full pipeline, using a shared or per-batch lookups folder. Consecutive
        batches overlap: while one is validated and modelled, the next is ingested, parsed and compared with
        silver; while the first is served, the next is merged into silver.
        """
        if not isinstance(lookups_folders, Mapping):
            lookups_folders = dict.fromkeys(trips_folders, lookups_folders)
        lake, verdicts, pending_validations = self.lake, [], []

        def prepare_batch(batch_id: str) -> Callable[[], None]:
            already_loaded = bronze.ingest_trips(
                lake, {batch_id: trips_folders[batch_id]}, self.strict, self.backdate
            )
            self.on_step("ingested")
            if pending_validations:
                return silver.prepare_merge(lake, batch_id, is_new=not already_loaded)
            # There is no validation to overlap with, so run the whole merge in parallel with the lookup load.
            return partial(
                silver.merge_delivery, lake, batch_id, is_new=not already_loaded
            )

        def validate_and_release(
            batch_id: str, periods: Collection[date | None] | None
        ) -> None:
            verdicts.append(self._release_or_stop(batch_id, periods))

        def serve_if_accepted() -> None:
            if verdicts and verdicts[-1].decision == GO:
                self.serve_gold()

        for batch_id in sorted(trips_folders):
            with staging_scope(lake.spark):
                merge, *_ = run_parallel(
                    lake.spark, partial(prepare_batch, batch_id), *pending_validations
                )
                pre_merge_version = lake.changes.last_change()
                model_lookups = partial(
                    self._model_lookups, batch_id, lookups_folders.get(batch_id)
                )
                run_parallel(lake.spark, merge, model_lookups, serve_if_accepted)
                self.on_step("cleaned")
            pending_validations = [
                partial(
                    validate_and_release,
                    batch_id,
                    lake.changes.since(pre_merge_version),
                )
            ]
        with staging_scope(lake.spark):
            run_parallel(lake.spark, *pending_validations)
        serve_if_accepted()
        return verdicts

    def refresh_lookups(
        self, lookups_folder: str, run_id: str = "lookup_refresh"
    ) -> Verdict:
        """Replace the five lookups without loading trips, and serve all valid trips with the new keys.

        ``run_id`` is used as the batch id in lineage and the data quality log. If a check cannot run, raises
        ``BatchStopped`` and leaves gold, the export and the warehouse unchanged.
        """
        with staging_scope(self.lake.spark):
            self._load_lookups(run_id, lookups_folder)
            with self._next_star() as star:
                verdict = revalidate_good_trips(self.lake, star, run_id, self.suite)
        self.serve_gold()
        return verdict

    def release_gold(
        self,
        batch_id: str,
        periods: Collection[date | None] | None = None,
        ready: Collection[str] = (),
    ) -> Verdict:
        """Validate a stored silver batch, and release a star schema with the valid trips of all batches.

        ``periods`` lists the batch's date partitions, if known. ``ready`` names the dimensions already written
        for the next release. If the batch has no valid trips or a check cannot run, raises
        ``BatchStopped`` after saving the data quality log and the quarantine.
        """
        with self._next_star(ready) as star:
            (verdict,) = validate_batches(
                self.lake, star, [batch_id], self.suite, periods
            )
            if verdict.decision != STOP_ERROR:
                reroute_changed_batches(self.lake, self.suite.rules)
            if verdict.decision != GO:
                raise BatchStopped(verdict)
        return verdict

    def republish(self) -> None:
        """Rebuild and serve gold from the stored valid trips, after maintenance has changed them."""
        gold.build_gold(self.lake, self.lake.valid_trips.read())
        self.serve_gold()

    def serve_gold(self) -> None:
        """Export the live star schema and load it into the warehouse."""
        export_gold(self.lake.star(), self.export_folder)
        self.on_step("exported")
        self.load_warehouse()

    def load_warehouse(self) -> None:
        """Reload the serving tables from the export, or create them on the first run."""
        load = (
            self.warehouse.reload if self.warehouse.count() else self.warehouse.create
        )
        load(
            self.export_folder, on_loaded=lambda table: self.on_step(f"loaded {table}")
        )
        self.on_step("served")

    @contextmanager
    def _next_star(self, ready: Collection[str] = ()) -> Iterator[StarSchema]:
        """Yield a star schema with new dimensions for validation; on success, write its facts and release it."""
        with self.lake.gold.release() as folder:
            star = StarSchema(self.lake.spark, folder, self.lake.silver_trips.layout())
            gold.write_dimensions(
                star,
                gold.build_silver_dimensions(self.lake),
                set(KEYED_DIMENSIONS) - set(ready),
            )
            yield star
            self.on_step("validated")
            gold.refresh_facts(self.lake, star)
        self.on_step("modelled")

    def _release_or_stop(
        self, batch_id: str, periods: Collection[date | None] | None
    ) -> Verdict:
        try:
            return self.release_gold(batch_id, periods, ready=LOOKUP_DIMENSIONS)
        except BatchStopped as error:
            return error.verdict

    def _model_lookups(self, batch_id: str, folder: str | None) -> None:
        """Load the lookups and write their dimensions for the next release; they do not depend on trips."""
        self._load_lookups(batch_id, folder)
        star = StarSchema(self.lake.spark, self.lake.gold.idle())
        gold.write_dimensions(
            star, gold.build_lookup_dimensions(self.lake), LOOKUP_DIMENSIONS
        )

    def _load_lookups(self, batch_id: str, folder: str | None) -> None:
        if folder is not None:
            bronze.ingest_lookups(self.lake, batch_id, folder)
            silver.write_lookups(self.lake, silver.read_bronze_lookups(self.lake))
