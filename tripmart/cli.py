"""Run the jobs from a shell or a scheduler. The exit status is 1 if a batch was stopped."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path

from tripmart.jobs import bronze, gold, silver
from tripmart.jobs.batch import BatchJob
from tripmart.jobs.dashboard import refresh_dashboard
from tripmart.jobs.export import export_gold, summarize_export
from tripmart.jobs.inventory import count_batches
from tripmart.jobs.lakehouse import Lakehouse
from tripmart.jobs.layers import LAYERS, run_sql
from tripmart.jobs.validation import BatchStopped, read_history
from tripmart.maintenance.deliveries import roll_back_batch
from tripmart.maintenance.quarantine import release_quarantine
from tripmart.plans.rules import STANDARD_RULES
from tripmart.quality.quarantine import summarize_quarantine
from tripmart.quality.suite import Suite
from tripmart.session import build_session
from tripmart.sources.tables import Periods

Options = argparse.Namespace
Command = Callable[[BatchJob, Options], None]


def process(job: BatchJob, options: Options) -> None:
    """Take one batch from CSV files to the serving tables; run it again to resume or correct it."""
    print(
        json.dumps(
            job.process(options.batch_id, options.trips, options.lookups)._asdict()
        )
    )


def ingest(job: BatchJob, options: Options) -> None:
    """Load one batch's CSV files into bronze."""
    bronze.ingest_trips(
        job.lake, {options.batch_id: options.trips}, job.strict, job.backdate
    )
    if options.lookups:
        bronze.ingest_lookups(job.lake, options.batch_id, options.lookups)


def clean(job: BatchJob, options: Options) -> None:
    """Rebuild all of silver from bronze."""
    silver.build_silver(
        job.lake,
        job.lake.bronze_trips.read_merged(),
        silver.read_bronze_lookups(job.lake),
    )


def model(job: BatchJob, options: Options) -> None:
    """Rebuild gold from all of silver, bad trips included."""
    gold.build_gold(job.lake)


def validate(job: BatchJob, options: Options) -> None:
    """Check one batch, quarantine its bad trips and rebuild gold from the good trips of all batches."""
    print(json.dumps(job.release_gold(options.batch_id)._asdict()))


def export(job: BatchJob, options: Options) -> None:
    """Export gold as Parquet and list what was written."""
    export_gold(job.lake.star(), job.export_folder, options.single_file)
    summarize_export(job.lake.spark, job.export_folder).show(truncate=False)


def reload(job: BatchJob, options: Options) -> None:
    """Load the serving tables from the export, creating them the first time."""
    job.load_warehouse()


def dashboard(job: BatchJob, options: Options) -> None:
    """Store the dashboard's panels under the root, and show them."""
    job.warehouse.expose_views()
    for panel, result in refresh_dashboard(
        job.lake.spark, f"{job.lake.root}/dashboard"
    ).items():
        print(panel)
        result.show(options.rows)


def rollback(job: BatchJob, options: Options) -> None:
    """Withdraw a batch from every layer and publish what remains."""
    roll_back_batch(job.lake, options.batch_id, job.suite.rules).groupBy(
        "outcome"
    ).count().show()
    job.republish()


def release(job: BatchJob, options: Options) -> None:
    """Judge the quarantine again under the given limits, and publish the trips that now pass."""
    release_quarantine(job.lake, job.suite.rules).groupBy("outcome").count().show()
    job.republish()


def status(job: BatchJob, options: Options) -> None:
    """Show each batch's rows per layer, the quarantine and the latest check results."""
    count_batches(job.lake).orderBy("batch_id", ascending=False).show(
        options.rows, truncate=False
    )
    summarize_quarantine(job.lake.quarantine.read_or_empty()).show(
        options.rows, truncate=False
    )
    read_history(job.lake).show(options.rows, truncate=False)


def lookups(job: BatchJob, options: Options) -> None:
    """Take a new delivery of the five lookups, and publish all good trips under the new keys."""
    print(json.dumps(job.refresh_lookups(options.folder)._asdict()))


def sql(job: BatchJob, options: Options) -> None:
    """Run a query over any stored tables, called LAYER_NAME or, in the chosen layer, NAME."""
    run_sql(job.lake, options.query, options.layer).show(options.rows, truncate=False)


def main(arguments: Sequence[str] | None = None) -> int:
    """Run the command that ``arguments`` name, and return the exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tripmart").setLevel(logging.INFO)
    try:
        options.command(_build_job(options), options)
    except BatchStopped as stop:
        print(json.dumps(stop.verdict._asdict()))
        return 1
    return 0


def _build_job(options: Options) -> BatchJob:
    lake = Lakehouse(build_session(options.master), options.root)
    in_force = lake.rules(STANDARD_RULES)
    limits = {"max_distance": options.max_distance, "horizon": options.horizon}
    rules = replace(
        in_force, **{name: limit for name, limit in limits.items() if limit is not None}
    )
    if rules != in_force:
        lake.set_rules(rules)
    job = BatchJob.beside(replace(lake, periods=Periods(options.grain, rules.horizon)))
    return replace(
        job,
        export_folder=options.export_folder or job.export_folder,
        suite=Suite(
            rules,
            sql_checks={
                path.stem: path.read_text(encoding="utf-8") for path in options.check
            },
        ),
        strict=options.strict,
        backdate=options.backdate,
    )


def _build_parser() -> argparse.ArgumentParser:
    shared = argparse.ArgumentParser(add_help=False)
    option = shared.add_argument
    option("--root", required=True, help="folder of the lakehouse")
    option("--master", help="Spark master, unless spark-submit sets it")
    option("--export-folder", help="where gold is exported; ROOT/export by default")
    option(
        "--strict",
        action="store_true",
        help="refuse a batch that has an unreadable value",
    )
    option(
        "--backdate",
        action="store_true",
        help="let a late batch win over those with later ids",
    )
    option(
        "--max-distance",
        type=float,
        help="longest possible trip, in miles; kept for later runs",
    )
    option(
        "--horizon",
        type=date.fromisoformat,
        help="last possible trip date; kept for later runs",
    )
    option(
        "--grain",
        choices=["day", "week", "month"],
        default="month",
        help="how a new silver table is split",
    )
    option(
        "--check",
        type=Path,
        action="append",
        default=[],
        help="file with a further SQL check; may be repeated",
    )
    option("--rows", type=int, default=20, help="how many rows to show")

    parser = argparse.ArgumentParser(prog="tripmart", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command, *positionals: str) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            command.__name__, parents=[shared], help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name in positionals:
            subparser.add_argument(name)
        return subparser

    for loader in (add(process, "batch_id"), add(ingest, "batch_id")):
        loader.add_argument("trips", help="folder of the batch's CSV files")
        loader.add_argument(
            "--lookups", help="folder of the five lookup files; needed on the first run"
        )
    add(clean)
    add(model)
    add(validate, "batch_id")
    add(export).add_argument(
        "--single-file", action="store_true", help="write one file per table"
    )
    add(reload)
    add(dashboard)
    add(rollback, "batch_id")
    add(release)
    add(status)
    add(lookups, "folder")
    add(sql, "query").add_argument(
        "--layer", choices=LAYERS, default="gold", help="layer of unqualified names"
    )
    return parser
