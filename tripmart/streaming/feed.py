"""Parquet file stream helpers and the base class for the jobs that consume these streams."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tripmart.sources import files
from tripmart.sources.scratch import new_scratch_path, staging_scope
from tripmart.sources.writers import unsorted_writes


@dataclass(frozen=True)
class IncrementalJob(ABC):
    """Base class for ``foreachBatch`` jobs that store their tables and checkpoint under ``root``."""

    spark: SparkSession
    root: str

    @abstractmethod
    def add(self, batch_df: DataFrame, micro_batch_id: int) -> None:
        """Apply one micro-batch to the job's tables. Spark retries the last micro-batch after a failure."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return a writer that runs this job on ``stream_df`` and can be started with any trigger."""

        def process_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
            with staging_scope(self.spark):
                self.add(batch_df, micro_batch_id)

        return stream_df.writeStream.foreachBatch(process_batch).option(
            "checkpointLocation", f"{self.root}/progress"
        )


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    max_bytes_per_trigger: int = 64 * 2**30,
) -> DataFrame:
    """Stream the Parquet files that arrive under ``input_dir``, splitting a backlog into bounded micro-batches."""
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", max_bytes_per_trigger
    )
    return reader.parquet(input_dir, recursiveFileLookup=True)


def drain(writer: DataStreamWriter) -> None:
    """Resume from the checkpoint, process all available data, and stop."""
    with unsorted_writes(SparkSession.active()):
        writer.trigger(availableNow=True).start().awaitTermination()


def replay(
    df: DataFrame,
    build_writer: Callable[[DataFrame], DataStreamWriter],
    increments: int = 3,
) -> None:
    """Backfill a streaming job from ``df`` in ``increments`` chunks, restarting the query for each chunk.

    Rows are assigned to chunks by hash, so they arrive out of order, like late-arriving trips.
    """
    spark = df.sparkSession
    scratch_dir = new_scratch_path(spark, "feed")
    chunked_df = df.withColumn("increment", F.pmod(F.xxhash64(*df.columns), increments))
    with unsorted_writes(spark):
        chunked_df.write.partitionBy("increment").parquet(f"{scratch_dir}/waiting")
    for name in files.list_names(spark, f"{scratch_dir}/waiting"):
        if name.startswith("increment="):
            files.move(
                spark,
                f"{scratch_dir}/waiting/{name}",
                f"{scratch_dir}/inbox/{name.removeprefix('increment=')}",
            )
            drain(
                build_writer(
                    read_parquet_stream(spark, f"{scratch_dir}/inbox", df.schema)
                )
            )
