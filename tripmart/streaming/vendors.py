"""Maintain the SCD Type 2 vendor history from name changes that arrive out of order."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tripmart.operators.joins import join_lookup
from tripmart.plans.dimensions import vendor_versions
from tripmart.plans.silver import clean_lookup
from tripmart.schemas import RAW_LOOKUP_SCHEMAS, VENDOR_VERSIONS_SCHEMA
from tripmart.sources.releases import BlueGreenTable
from tripmart.sources.tables import Table
from tripmart.streaming.feed import IncrementalJob


@dataclass(frozen=True)
class VendorHistoryUpdater(IncrementalJob):
    """Maintain the history of the cleaned ``vendors``. Readers always see one current version per vendor and no gaps."""

    vendors: DataFrame

    @property
    def versions(self) -> BlueGreenTable:
        """The history table, with one row per vendor and version."""
        return BlueGreenTable(
            self.spark, f"{self.root}/versions", VENDOR_VERSIONS_SCHEMA
        )

    def open(self) -> None:
        """Initialize the history with each vendor's first version, unless it is already initialized."""
        if self.versions.count() == 0:
            self.versions.replace(
                self._history(self.vendors, self._changes().read_or_empty())
            )

    def add(self, batch_df: DataFrame, micro_batch_id: int) -> None:
        """Rebuild the history of the vendors in the micro-batch from the change log, leaving the others unchanged.

        The full log is retained because a late change can split any version and same-day changes conflict.
        A retried micro-batch only appends exact duplicates, which cleaning removes.
        """
        self.open()
        changes_table = self._changes()
        changes_table.append(batch_df)
        affected_ids_df = batch_df.select("vendor_id").distinct()
        affected_dfs = (
            join_lookup(df, affected_ids_df, ["vendor_id"], "left_semi")
            for df in (self.vendors, changes_table.read())
        )
        unchanged_df = join_lookup(
            self.versions.read(), affected_ids_df, ["vendor_id"], "left_anti"
        )
        self.versions.replace(unchanged_df.unionByName(self._history(*affected_dfs)))

    def _changes(self) -> Table:
        return Table(
            self.spark,
            f"{self.root}/changes",
            RAW_LOOKUP_SCHEMAS["vendor_name_changes"],
        )

    @staticmethod
    def _history(vendors_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return vendor_versions(
            vendors_df, clean_lookup("vendor_name_changes", changes_df)
        )
