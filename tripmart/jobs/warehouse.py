"""The serving tables that dashboards and analysts query."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tripmart.jobs.export import read_tables
from tripmart.operators.columns import conform_to_schema
from tripmart.parallel import parallel_map
from tripmart.sources.switches import BlueGreenReleases
from tripmart.sources.tables import Table

# Callback invoked with each table's name after it is loaded and before it goes live.
OnLoaded = Callable[[str], None]


@dataclass(frozen=True)
class Warehouse(BlueGreenReleases):
    """Eight serving tables under ``root``. Readers see the previous release until the new one is fully loaded."""

    def create(self, export_folder: str, on_loaded: OnLoaded | None = None) -> None:
        """Create or replace the tables with the schemas and rows of an export."""
        self.serve(read_tables(self.spark, export_folder), on_loaded)

    def reload(self, export_folder: str, on_loaded: OnLoaded | None = None) -> None:
        """Reload all tables from an export, preserving each table's existing schema.

        Columns are matched by name, case-insensitively. Extra columns in the export are ignored, and
        missing columns are filled with nulls. A missing export fails before any table is modified.
        """
        exported_tables = read_tables(self.spark, export_folder)
        serving_tables = self.tables()
        self.serve(
            {
                name: conform_to_schema(
                    exported_tables[name], serving_tables[name].schema, lenient=False
                )
                for name in serving_tables
            },
            on_loaded,
        )

    def serve(
        self, tables: Mapping[str, DataFrame], on_loaded: OnLoaded | None = None
    ) -> None:
        """Load ``tables`` in parallel, then atomically switch readers to the new release."""
        with self.release() as folder:

            def load_table(name: str) -> None:
                Table(self.spark, f"{folder}/{name}", tables[name].schema).overwrite(
                    tables[name]
                )
                if on_loaded:
                    on_loaded(name)

            parallel_map(self.spark, load_table, tables)

    def read(self, name: str) -> DataFrame:
        """Read one serving table from the live release."""
        return self.spark.read.parquet(f"{self.live()}/{name}")

    def tables(self) -> dict[str, DataFrame]:
        """Read all serving tables from the same release."""
        return read_tables(self.spark, self.live())

    def expose_views(self) -> None:
        """Register each table of the live release as a temporary view in this session."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(name)
