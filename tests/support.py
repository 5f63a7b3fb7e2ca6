"""Helpers for building small test inputs and comparing results with DuckDB."""

from __future__ import annotations

import math
import random
import threading
import uuid
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripmart.plans.mart import SOURCE_SCHEMAS
from tripmart.schemas import RAW_TRIPS_SCHEMA
from tripmart.sources.records import from_records
from tripmart.sources.scratch import stage

PADDING_BYTES = 1000

_DUCKDB_TYPES = {"int": "INTEGER", "string": "VARCHAR", "timestamp_ntz": "TIMESTAMP"}


def make_trip(
    pickup: str | None = "2019-01-10 08:00:00",
    minutes: float = 10,
    batch: int = 1,
    **overrides: Any,
) -> dict:
    """Build a valid bronze row and apply ``overrides``. ``loaded_at`` defaults to day ``batch`` of June 2019."""
    start = pickup and datetime.fromisoformat(pickup)
    return {
        **dict.fromkeys(RAW_TRIPS_SCHEMA.names),
        "vendor_id": 1,
        "pickup_datetime": start,
        "dropoff_datetime": start and start + timedelta(minutes=minutes),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "pickup_location_id": 10,
        "dropoff_location_id": 20,
        "rate_code_id": 1,
        "payment_type": 1,
        "fare_amount": 9.0,
        "tip_amount": 1.0,
        "total_amount": 10.0,
        "batch_id": f"batch_{batch:02}",
        "loaded_at": datetime(2019, 6, batch),
        "source_file": f"trips_{batch}.csv",
        **overrides,
    }


def bronze(spark: SparkSession, *trips: dict) -> DataFrame:
    """Create a bronze DataFrame from rows built by ``make_trip``."""
    return from_records(
        spark,
        ([row[name] for name in RAW_TRIPS_SCHEMA.names] for row in trips),
        RAW_TRIPS_SCHEMA,
    )


def table(
    spark: SparkSession, schema_ddl: str, records: Iterable[Sequence[Any]]
) -> DataFrame:
    """Create a DataFrame from ``records`` and a DDL schema string."""
    return from_records(spark, records, StructType.fromDDL(schema_ddl))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows of ``df`` as tuples, sorted with nulls first. Select only ``columns`` if any are given."""
    return sorted(_collect_rows(df.select(*columns) if columns else df), key=_sort_key)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of ``df`` as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def losing_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by unregistering all shuffle output once during each job."""
    map_output_tracker = spark._jsc.sc().env().mapOutputTracker()
    status_tracker = spark.sparkContext.statusTracker()
    stop_event = threading.Event()
    affected_job_ids = set()

    def inject_shuffle_loss() -> None:
        while not stop_event.wait(0.01):
            if new_job_ids := set(status_tracker.getActiveJobsIds()) - affected_job_ids:
                affected_job_ids.update(new_job_ids)
                map_output_tracker.removeOutputsOnHost(
                    spark._jsc.sc().env().blockManager().blockManagerId().host()
                )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_shuffle_loss)
        try:
            yield
        finally:
            stop_event.set()
    future.result()
    assert affected_job_ids


@dataclass
class JobMetrics:
    """Total shuffle write bytes and highest per-stage peak execution memory (sorts and hash maps) for a set of jobs."""

    shuffled: int = 0
    memory: int = 0


@contextmanager
def measuring(spark: SparkSession) -> Iterator[JobMetrics]:
    """Yield metrics for the jobs run inside the block. The values are populated when the block exits."""
    context, metrics = spark._jsc.sc(), JobMetrics()

    def run_marker_stage() -> int:
        job_tag = uuid.uuid4().hex
        spark.sparkContext.addJobTag(job_tag)
        spark.range(1, numPartitions=1).collect()
        spark.sparkContext.removeJobTag(job_tag)
        context.listenerBus().waitUntilEmpty()
        (job_id,) = context.statusTracker().getJobIdsForTag(job_tag)
        return max(spark.sparkContext.statusTracker().getJobInfo(job_id).stageIds)

    first_stage_id = run_marker_stage()
    yield metrics
    for stage_id in range(first_stage_id, run_marker_stage()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = context.statusStore().lastStageAttempt(stage_id)
            metrics.shuffled += stage.shuffleWriteBytes()
            metrics.memory = max(metrics.memory, stage.peakExecutionMemory())


def make_padded_trips(
    spark: SparkSession, vendor_ids: range, batch: int = 1
) -> DataFrame:
    """Stage one bronze row per vendor, with a random ``PADDING_BYTES``-byte file name to defeat shuffle compression."""
    rng = random.Random(batch)
    trips = (
        make_trip(
            vendor_id=vendor_id,
            batch=batch,
            source_file=rng.randbytes(PADDING_BYTES // 2).hex(),
        )
        for vendor_id in vendor_ids
    )
    return stage(bronze(spark, *trips))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all source tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, schema in SOURCE_SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def run_sql(data_dir: str, statement: str) -> duckdb.DuckDBPyRelation:
    """Run ``statement`` in DuckDB against the source tables in ``data_dir``."""
    connection = duckdb.connect()
    for name in SOURCE_SCHEMAS:
        connection.execute(f"CREATE TABLE {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection.sql(statement)


def assert_matches_sql(
    df: DataFrame, data_dir: str, statement: str, ordered: bool = False
) -> None:
    """Assert that the column names, types and rows of ``df`` match the DuckDB result of ``statement``."""
    expected = run_sql(data_dir, statement)
    columns = [
        (name, _DUCKDB_TYPES.get(dtype, dtype.upper())) for name, dtype in df.dtypes
    ]
    assert columns == list(zip(expected.columns, map(str, expected.types))), (
        columns,
        expected.types,
    )
    assert_same_rows(_collect_rows(df), expected.fetchall(), ordered)


def assert_same_rows(
    actual: Sequence[tuple], expected: Sequence[tuple], ordered: bool = False
) -> None:
    """Assert that the rows are equal, tolerating floating-point error caused by summation order."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for ours, theirs in zip(actual, expected):
        assert all(map(_values_match, ours, theirs)), f"{ours} instead of {theirs}"


def _collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def _values_match(ours: Any, theirs: Any) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-10, abs_tol=1e-9) or (
            math.isnan(ours) and math.isnan(theirs)
        )
    return ours == theirs


def _sort_key(row: tuple) -> tuple:
    def key(value: Any) -> tuple:
        if isinstance(value, float):
            return (2,) if math.isnan(value) else (1, round(value, 6))
        return (0,) if value is None else (1, value)

    return tuple(map(key, row))
