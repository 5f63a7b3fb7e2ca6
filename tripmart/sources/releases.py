"""A blue-green table that never exposes partial writes to readers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tripmart.sources.records import from_records
from tripmart.sources.switches import BlueGreenReleases
from tripmart.sources.tables import Table


@dataclass(frozen=True)
class BlueGreenTable(BlueGreenReleases):
    """A table that is replaced atomically, so a new version can be derived from the current one."""

    schema: StructType

    def table_in(self, folder: str) -> Table:
        """Return the copy of the table in the given blue or green folder."""
        return Table(self.spark, f"{folder}/rows", self.schema)

    def read(self) -> DataFrame:
        """Read the live version, or return an empty DataFrame before the first release."""
        if self.count() == 0:
            return from_records(self.spark, [], self.schema)
        return self.table_in(self.live()).read()

    def replace(self, rows: DataFrame) -> None:
        """Replace the whole table with ``rows`` in a new release."""
        with self.release() as folder:
            self.table_in(folder).overwrite(rows)
