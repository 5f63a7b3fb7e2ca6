"""Restore archived source data as CSV files so that it can be re-ingested."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.quoting import identifier
from tripmart.operators.keys import position_in_partition
from tripmart.parallel import parallel_map
from tripmart.sources import files
from tripmart.sources.csv_files import CRLF, FILE_KEY, get_first_lines

LINES_PER_CHUNK = 500_000


def land_trip_files(
    lines: DataFrame, folder: str, lines_per_piece: int = LINES_PER_CHUNK
) -> dict[str, str]:
    """Write a line table as files under a new ``folder`` and return each batch's folder.

    Large files are split into chunks that each start with the header, so no single task writes the whole file.
    """
    chunk_index = F.expr(f"line_no div {lines_per_piece}")
    chunked_lines = lines.withColumn("piece", chunk_index)
    headers = (
        chunked_lines.select(*FILE_KEY, "piece")
        .distinct()
        .join(get_first_lines(lines), list(FILE_KEY))
    )
    repeated_headers = headers.filter(F.col("piece") > chunk_index)
    (
        chunked_lines.unionByName(repeated_headers)
        .repartition(*FILE_KEY, "piece")
        .sortWithinPartitions(*FILE_KEY, "piece", "line_no")
        .drop("line_no")
        .write.partitionBy(*FILE_KEY, "piece")
        .option("maxRecordsPerFile", 0)
        .text(folder)
    )
    return files.list_partition_folders(lines.sparkSession, folder, "batch_id")


def land_lookup_files(
    spark: SparkSession, lookups: Mapping[str, DataFrame], folder: str
) -> None:
    """Write each lookup table to a new ``folder/NAME.csv`` in its publisher's format."""
    parallel_map(
        spark,
        lambda name: _write_crlf_csv(lookups[name], f"{folder}/{name}.csv"),
        lookups,
    )


def _write_crlf_csv(df: DataFrame, path: str) -> None:
    """Write CSV with an uppercase header and CRLF endings. Spark's CSV writer would alter line breaks in values."""
    header = ",".join(df.columns).upper() + CRLF
    record = F.concat_ws(",", *map(_escape_csv_field, df.columns))
    text = F.concat(F.when(position_in_partition() == 1, header).otherwise(""), record)
    df.select(text).write.option("maxRecordsPerFile", 0).text(path, lineSep=CRLF)


def _escape_csv_field(column: str) -> Column:
    text = f"coalesce(CAST({identifier(column)} AS STRING), '')"
    return F.expr(
        rf"""if({text} RLIKE r'[",\r\n]', '"' || replace({text}, '"', '""') || '"', {text})"""
    )
