"""Ingest raw CSV files into bronze, adding only lineage columns."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.times import utc_now, timestamp_ntz_literal
from tripmart.jobs.lakehouse import Lakehouse
from tripmart.operators.columns import union_all
from tripmart.parallel import parallel_map_by_name, parallel_map
from tripmart.quality.deliveries import validate_castable
from tripmart.schemas import SOURCE_TRIP_SCHEMA, RAW_LOOKUP_SCHEMAS
from tripmart.sources.csv_files import read_csv_with_schema, read_csv_with_schema_drift


def ingest_trips(
    lake: Lakehouse,
    folders: Mapping[str, str],
    strict: bool = False,
    backdate: bool = False,
) -> set[str]:
    """Ingest one or more batches in a single write. ``folders`` maps each batch id to its CSV folder.

    Reloading a batch replaces its rows but keeps its original load time; otherwise deduplication would
    prefer duplicates from later batches. With ``backdate``, a late-arriving batch gets a load time before
    all batches with later ids, so its records take precedence. With ``strict``, any value that cannot be
    cast fails the load. Returns the ids of the batches that were already loaded.
    """
    if not folders:
        return set()
    existing_ids = lake.bronze_trips.partition_values()
    already_loaded = existing_ids & set(folders)
    is_late = backdate and max(existing_ids, default="") > min(folders)
    load_times = _read_load_times(lake, existing_ids if is_late else already_loaded)
    for offset, batch_id in enumerate(sorted(set(folders) - set(load_times))):
        now = utc_now() + timedelta(microseconds=offset)
        load_times[batch_id] = (
            _backdate_load_time(batch_id, load_times, now) if backdate else now
        )

    def read_with_lineage(batch_id: str) -> DataFrame:
        lineage = {
            "batch_id": F.lit(batch_id),
            "loaded_at": timestamp_ntz_literal(load_times[batch_id]),
        }
        return read_csv_with_schema_drift(
            lake.spark, folders[batch_id], SOURCE_TRIP_SCHEMA.names
        ).withColumns(lineage)

    trips = union_all(
        parallel_map(lake.spark, read_with_lineage, folders), fill_missing=True
    )
    if strict:
        validate_castable(trips)
    lake.bronze_trips.replace_partitions(trips, including=folders)
    return already_loaded


def ingest_lookups(lake: Lakehouse, batch_id: str, folder: str) -> None:
    """Overwrite the five bronze lookups from ``folder/NAME.csv``. Nothing is written if a file is missing."""
    lineage = {
        "batch_id": F.lit(batch_id),
        "loaded_at": timestamp_ntz_literal(utc_now()),
    }

    def read_lookup(name: str) -> DataFrame:
        return read_csv_with_schema(
            lake.spark, f"{folder}/{name}.csv", RAW_LOOKUP_SCHEMAS[name]
        ).withColumns(lineage)

    lookups = parallel_map_by_name(lake.spark, read_lookup, RAW_LOOKUP_SCHEMAS)
    parallel_map(
        lake.spark,
        lambda name: lake.bronze_lookup(name).overwrite(lookups[name]),
        lookups,
    )


def _read_load_times(
    lake: Lakehouse, batch_ids: Collection[str]
) -> dict[str, datetime]:
    if not batch_ids:
        return {}
    return dict(
        lake.bronze_trips.read_partitions(batch_ids)
        .groupBy("batch_id")
        .agg(F.min("loaded_at"))
        .collect()
    )


def _backdate_load_time(
    batch_id: str, load_times: Mapping[str, datetime], now: datetime
) -> datetime:
    """Return the midpoint of the first load with a later batch id and the preceding load; ``now`` if no id is later."""
    later_times = [
        loaded_at for other_id, loaded_at in load_times.items() if other_id > batch_id
    ]
    if not later_times:
        return now
    previous_time = max(
        (ts for ts in load_times.values() if ts < min(later_times)),
        default=min(later_times) - timedelta(hours=1),
    )
    return previous_time + (min(later_times) - previous_time) / 2
