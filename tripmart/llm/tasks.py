"""Run Python functions over Arrow batches on executors, and materialize results to survive executor loss."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby, islice, pairwise
from operator import itemgetter
from pathlib import Path
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripmart.sources import files
from tripmart.sources.scratch import new_scratch_path, stage

# Intermediate arrays are many times larger than the input text; this slice size keeps them near CPU cache size.
SLICE_BYTES = 2**19

_ROWS_PER_BATCH = 4096
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch storage and clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return stage(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so they do not need it installed."""
    package_dir = Path(__file__).parents[1]
    if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    path = f"{new_scratch_path(spark, package_dir.name)}.zip"
    files.create(spark, path, zip_buffer.getvalue())
    files.remove_at_exit(spark, path)
    spark.sparkContext.addPyFile(path)
    _contexts_with_library.add(spark.sparkContext)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Mapping[str, Any]],
    schema: str,
    sized_by: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to slices of whole rows, each with about ``slice_bytes`` in the ``sized_by`` column.

    ``func`` returns a mapping from each column name in ``schema`` to its values, with any number of rows.
    """
    ship_library(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slice_ids = (
                np.cumsum(pc.binary_length(batch[sized_by]).to_numpy()) // slice_bytes
            )
            for start, stop in pairwise(
                [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(batch)]
            ):
                yield pa.RecordBatch.from_pydict(
                    func(batch.slice(start, stop - start)), output_schema
                )

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[Iterator[dict]], Iterable[tuple]],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func``, which yields rows of ``schema``, to each group sorted by ``order``.

    Rows are streamed, so a group does not have to fit in memory.
    """
    ship_library(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = (record for batch in batches for record in batch.to_pylist())
        results = (
            result
            for _, group in groupby(records, itemgetter(*keys))
            for result in func(group)
        )
        while batch_rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*batch_rows)), schema=output_schema)

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order)
        .mapInArrow(process_partition, schema)
    )
