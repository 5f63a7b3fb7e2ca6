"""Export the star schema as Parquet, directly from the executors to any storage that Spark supports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.jobs.lakehouse import StarSchema
from tripmart.operators.columns import union_all
from tripmart.parallel import parallel_map_by_name, parallel_map
from tripmart.schemas import GOLD_SCHEMAS
from tripmart.sources import files
from tripmart.sources.tables import Table


def export_gold(star: StarSchema, folder: str, single_file: bool = False) -> None:
    """Write the eight gold tables to ``folder/NAME``, overwriting the previous export.

    Nothing is written if a table is missing, so a reload cannot pair new facts with stale dimensions.
    ``single_file`` is for loaders that need one file per table; use it only with small tables.
    """
    if missing := [
        name
        for name in GOLD_SCHEMAS
        if not files.exists(star.spark, star.table(name).path)
    ]:
        raise FileNotFoundError(f"{', '.join(missing)} not found under {star.folder}")

    def export_table(name: str) -> None:
        df = star.read(name)
        Table(star.spark, f"{folder}/{name}", GOLD_SCHEMAS[name]).overwrite(
            df.repartition(1) if single_file else df
        )

    parallel_map(star.spark, export_table, GOLD_SCHEMAS)
    require_tables(star.spark, folder)


def require_tables(spark: SparkSession, folder: str) -> None:
    """Raise if any gold table has no data file under ``folder``. Even an empty table has one."""
    missing = [
        name
        for name in GOLD_SCHEMAS
        if not files.count_glob_matches(spark, f"{folder}/{name}/*.parquet")
    ]
    if missing:
        raise FileNotFoundError(
            f"no Parquet files for {', '.join(missing)} under {folder}"
        )


def read_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the eight gold tables under ``folder``, inferring each schema from its files."""
    require_tables(spark, folder)
    return parallel_map_by_name(
        spark, lambda name: spark.read.parquet(f"{folder}/{name}"), GOLD_SCHEMAS
    )


def list_exported_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the table name, path and size in bytes of each exported file, without opening it."""
    files_df = spark.read.load(
        [f"{folder}/{name}" for name in GOLD_SCHEMAS],
        "binaryFile",
        pathGlobFilter="*.parquet",
    )
    return files_df.selectExpr(
        "element_at(split(path, '/'), -2) AS table_name", "path", "length AS bytes"
    )


def summarize_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read the export and return each table's row, column and file counts and its size in kilobytes."""
    counts_df = union_all(
        df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
        )
        for name, df in read_tables(spark, folder).items()
    )
    sizes_df = (
        list_exported_files(spark, folder)
        .groupBy("table_name")
        .agg(
            F.count("*").alias("file_count"),
            F.round(F.sum("bytes") / 1024, 1).alias("size_kb"),
        )
    )
    return counts_df.join(sizes_df, "table_name")
