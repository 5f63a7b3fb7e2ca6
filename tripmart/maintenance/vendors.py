"""Apply new name changes to the SCD Type 2 vendor dimension and rekey the facts that reference it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.bands import first_matching_label
from tripmart.operators.joins import join_lookup, join_one_to_one
from tripmart.operators.keys import add_row_number
from tripmart.operators.versions import merge_versions
from tripmart.plans.dimensions import prepare_name_changes
from tripmart.plans.enrich import with_vendor
from tripmart.schemas import TRIP_KEY
from tripmart.sources.releases import BlueGreenTable
from tripmart.sources.scratch import stage
from tripmart.sources.tables import DatePartitionedTable

_VERSION_KEY = ("vendor_id", "version_no")


def merge_name_changes(dimension: BlueGreenTable, changes: DataFrame) -> DataFrame:
    """Merge cleaned ``changes`` into the dimension table, and return it with each row's ``merge_action``.

    Existing versions keep their surrogate keys, so facts stay valid; new keys continue from the current
    maximum. The action is ``INSERTED``, ``CLOSED`` if the version is no longer current, or ``KEPT``.
    """
    existing = dimension.read()
    existing_keys = existing.select(
        *_VERSION_KEY, "vendor_sk", F.col("is_current").alias("was_current")
    )
    merged = merge_versions(
        existing, prepare_name_changes(changes), "vendor_id", "vendor_name"
    )
    versions = stage(join_one_to_one(merged, existing_keys, _VERSION_KEY))

    max_vendor_sk = existing.agg(F.max("vendor_sk")).first()[0] or 0
    numbered = add_row_number(
        versions.filter("vendor_sk IS NULL"), _VERSION_KEY, "position"
    )
    new_versions = numbered.withColumn(
        "vendor_sk", F.col("position") + max_vendor_sk
    ).drop("position")
    dimension.replace(
        versions.filter("vendor_sk IS NOT NULL").unionByName(new_versions)
    )

    actions = {"INSERTED": "was_current IS NULL", "CLOSED": "was_current > is_current"}
    compared = join_one_to_one(
        dimension.read(), existing_keys.drop("vendor_sk"), _VERSION_KEY
    )
    return compared.withColumn(
        "merge_action", first_matching_label(actions, "KEPT")
    ).drop("was_current")


def rekey_facts(
    facts: DatePartitionedTable, old_dimension: DataFrame, new_dimension: DataFrame
) -> DataFrame:
    """Update each fact's ``vendor_sk`` to the vendor version effective on its trip date.

    ``facts`` must include the trip key. Only partitions with a changed ``vendor_sk`` are rewritten.
    Returns the changed facts with their old and new vendor versions.
    """

    def with_new_key(df: DataFrame) -> DataFrame:
        renamed = df.withColumnRenamed("vendor_sk", "old_vendor_sk")
        return with_vendor(
            renamed, new_dimension, "vendor_sk", "version_no", "vendor_name"
        )

    changed_facts = stage(
        with_new_key(facts.read())
        .filter(~F.col("vendor_sk").eqNullSafe(F.col("old_vendor_sk")))
        .withColumnsRenamed(
            {"version_no": "new_version_no", "vendor_name": "new_vendor_name"}
        )
        .select(
            *TRIP_KEY, "trip_date", "old_vendor_sk", "new_version_no", "new_vendor_name"
        )
    )
    facts.replace_periods(with_new_key(facts.read(facts.periods_of(changed_facts))))

    old_versions = old_dimension.selectExpr(
        "vendor_sk AS old_vendor_sk",
        "version_no AS old_version_no",
        "vendor_name AS old_vendor_name",
    )
    return join_lookup(changed_facts, old_versions, ["old_vendor_sk"]).select(
        *TRIP_KEY,
        "trip_date",
        "old_version_no",
        "old_vendor_name",
        "new_version_no",
        "new_vendor_name",
    )
