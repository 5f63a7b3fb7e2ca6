"""Parquet tables with a declared schema, supporting append, full overwrite and partition overwrite."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.functions.times import period_start
from tripmart.schemas import DATE, MAX_TRIP_DATE, build_schema
from tripmart.sources import files
from tripmart.sources.records import from_records
from tripmart.sources.scratch import has_shuffle
from tripmart.sources.switches import JsonState
from tripmart.sources.writers import unsorted_writes

_MAX_PERIOD_LENGTH = timedelta(days=31)


def isin_null_safe(column: Column, values: Collection[Any]) -> Column:
    """Like ``isin``, except that ``None`` in ``values`` matches null."""
    in_values = column.isin([value for value in values if value is not None])
    return in_values | column.isNull() if None in values else in_values


def rebalance_by(df: DataFrame, column: str) -> DataFrame:
    """Repartition for a partitioned write: small partitions get one file each, skewed ones span several tasks."""
    return df.repartitionByRange(column, F.spark_partition_id())


@dataclass(frozen=True)
class Table:
    """A Parquet table, optionally partitioned by one column.

    ``evolving`` enables schema evolution: columns outside ``schema`` are kept and tracked in metadata. Existing
    files are not rewritten when a column is added; it reads as null for them. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition: str | None = None
    evolving: bool = False

    def exists(self) -> bool:
        """Return whether the table has been written, even if it is empty."""
        return files.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read all rows with the declared schema. Fails if the table has never been written."""
        df = self.spark.read.schema(self.schema).parquet(self.path)
        return df.to(self.schema) if self.partition else df

    def read_merged(self) -> DataFrame:
        """Read all rows with the merged schema: declared columns first, then every column added since."""
        return replace(
            self, schema=build_schema(self.schema, self._added_columns())
        ).read_or_empty()

    def read_or_empty(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table has never been written."""
        return (
            self.read() if self.exists() else from_records(self.spark, [], self.schema)
        )

    def read_partitions(self, values: Collection[Any]) -> DataFrame:
        """Read the given partitions, using partition pruning to skip the rest."""
        return self.read_or_empty().filter(
            isin_null_safe(F.col(self.partition), values)
        )

    def partition_values(self) -> set[str | None]:
        """Return the values of all written partitions as strings, including truncated partitions."""
        return set(files.list_partition_folders(self.spark, self.path, self.partition))

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must not read from this table.

        Spark clears the folder first, so this fails if the folder contains files that are not part of the table.
        """
        visible_count = files.count_glob_matches(self.spark, f"{self.path}/[^._]*")
        data_glob = f"{self.partition}=*" if self.partition else "part-*.parquet"
        if visible_count and visible_count > files.count_glob_matches(
            self.spark, f"{self.path}/{data_glob}"
        ):
            raise FileExistsError(
                f"{self.path} holds files that are not part of the table"
            )
        self._write(df, "overwrite", partitionOverwriteMode="static")
        self._admit_columns(df)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` without modifying existing files."""
        self._admit_columns(df)
        self._write(df, "append")

    def replace_partitions(
        self, df: DataFrame, including: Collection[Any] = ()
    ) -> None:
        """Overwrite the partitions present in ``df``, and truncate any others listed in ``including``.

        Existing files are kept until every task has succeeded, so ``df`` may read from this table
        and the write tolerates executor loss.
        """
        self._admit_columns(df)
        observation = Observation()
        if including:
            df = df.observe(
                observation, F.collect_set(F.struct(self.partition)).alias("partitions")
            )
        self._write(df, "overwrite", partitionOverwriteMode="dynamic")
        if including:
            for value in set(including) - {
                partition[0] for partition in observation.get["partitions"]
            }:
                self.empty_partition(value)

    def empty_partition(self, value: Any) -> None:
        """Truncate one partition, which a dynamic partition overwrite cannot do."""
        value_str = None if value is None else str(value)
        if value_str not in self.partition_values():
            return
        table = (
            self.spark.read.schema(self.schema)
            .option("partitionOverwriteMode", "static")
            .parquet(self.path)
        )
        self.spark.sql(
            f"INSERT OVERWRITE {{table}} PARTITION ({self.partition} = :value) SELECT * FROM {{nothing}}",
            args={"value": value},
            table=table,
            nothing=from_records(self.spark, [], self.schema).drop(self.partition),
        )

    def _write(self, df: DataFrame, mode: str, **options: str) -> None:
        writer = (
            (df if self.evolving else df.to(self.schema))
            .write.mode(mode)
            .options(**options)
        )
        if self.partition:
            with unsorted_writes(df.sparkSession):
                writer.partitionBy(self.partition).parquet(self.path)
        else:
            writer.parquet(self.path)

    def _column_note(self) -> JsonState:
        return JsonState(self.spark, f"{self.path}/_added_columns")

    def _added_columns(self) -> StructType:
        schema_json = self._column_note().read() if self.evolving else None
        return StructType.fromJson(schema_json) if schema_json else StructType()

    def _admit_columns(self, df: DataFrame) -> None:
        undeclared = {
            field.name: field.dataType
            for field in df.schema
            if field.name not in self.schema.names
        }
        if self.evolving and undeclared:
            added_schema = self._added_columns()
            if new_columns := {
                name: data_type
                for name, data_type in undeclared.items()
                if name not in added_schema.names
            }:
                self._column_note().write(
                    build_schema(added_schema, **new_columns).jsonValue()
                )


@dataclass(frozen=True)
class Periods:
    """A partitioning scheme that maps dates to periods.

    A period is identified by its first day; rows with a null date have the period ``None``. Choose the ``grain``
    by data volume: a finer one rewrites less per update but creates more partitions. Years after the
    ``horizon`` year are always monthly, so that bad future timestamps do not create decades of daily partitions.
    """

    grain: str = "month"
    horizon: date = MAX_TRIP_DATE

    def of(self, column: str) -> Column:
        """Return the period of the date or timestamp in ``column``."""
        within_horizon = F.year(column) <= self.horizon.year
        return F.when(within_horizon, period_start(column, self.grain)).otherwise(
            period_start(column, "month")
        )

    def contain(self, column: str, periods: Collection[date | None]) -> Column:
        """Return a predicate matching ``column`` to ``periods``, with range bounds for Parquet data skipping."""
        starts = [start for start in periods if start]
        in_range = F.isnull(column) if None in periods else F.lit(False)
        if starts:
            in_range |= F.col(column).between(
                min(starts),
                min(max(starts), date.max - _MAX_PERIOD_LENGTH) + _MAX_PERIOD_LENGTH,
            )
        return in_range & isin_null_safe(self.of(column), periods)


@dataclass(frozen=True)
class DatePartitionedTable:
    """A table partitioned by date period, so that an update rewrites few files.

    The partitioning scheme (``periods``) is persisted at creation and applies until the table is overwritten,
    because an update with a different scheme would miss existing rows. Each task writes its own rows,
    so shuffled data should be rebalanced with ``gathered`` first.
    """

    spark: SparkSession
    path: str
    schema: StructType
    periods: Periods = Periods()
    date_column: str = "trip_date"
    evolving: bool = False

    def layout(self) -> Periods:
        """Return the persisted partitioning scheme, or the configured one if none is stored yet."""
        return self._stored_periods() or self.periods

    def period(self) -> Column:
        """Return an expression for each row's period."""
        return self.layout().of(self.date_column)

    def periods_of(self, df: DataFrame) -> set[date | None]:
        """Collect the distinct periods in ``df``. The result is bounded by the number of calendar periods."""
        return {row[0] for row in df.select(self.period()).distinct().collect()}

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` by period, so that the file count depends on data size rather than task count."""
        return (
            df.withColumn("period", self.period())
            .hint("rebalance", "period")
            .drop("period")
        )

    def read(self, periods: Collection[date | None] | None = None) -> DataFrame:
        """Read all rows, or only the given ``periods``. The result is empty if the table has never been written."""
        df = self._table().read_merged()
        return (
            df
            if periods is None
            else df.filter(isin_null_safe(F.col("period"), periods))
        ).drop("period")

    def overwrite(self, df: DataFrame, gather: bool = True) -> None:
        """Overwrite the table, rebalancing shuffled input. Pass ``gather=False`` if it is already rebalanced."""
        df_with_period = df.withColumn("period", self.periods.of(self.date_column))
        self._table().overwrite(
            df_with_period.hint("rebalance", "period")
            if gather and has_shuffle(df)
            else df_with_period
        )
        self._remember_periods()

    def append(self, df: DataFrame) -> None:
        """Append ``df`` without modifying existing files."""
        self._table().append(self._laid_out(df))

    def replace_periods(
        self, df: DataFrame, including: Collection[date | None] = ()
    ) -> None:
        """Overwrite the periods present in ``df``, and truncate any others listed in ``including``."""
        self._table().replace_partitions(self._laid_out(df), including)

    def _table(self) -> Table:
        return Table(
            self.spark,
            self.path,
            build_schema(self.schema, period=DATE),
            "period",
            self.evolving,
        )

    def _laid_out(self, df: DataFrame) -> DataFrame:
        self._remember_periods()
        return df.withColumn("period", self.period())

    def _stored_periods(self) -> Periods | None:
        for marker in files.list_names(self.spark, f"{self.path}/_periods"):
            grain, horizon = marker.split("_until_")
            return Periods(grain, date.fromisoformat(horizon))
        return None

    def _remember_periods(self) -> None:
        if self._stored_periods() is None:
            files.create(
                self.spark,
                f"{self.path}/_periods/{self.periods.grain}_until_{self.periods.horizon}",
            )
