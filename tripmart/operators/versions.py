"""SCD Type 2 history for a single attribute: one row per version, with an inclusive date range."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.operators.dedupe import keep_first
from tripmart.operators.joins import join_lookup

# Sentinel dates for the unbounded start and end of each history.
MIN_EFFECTIVE_DATE = date(1900, 1, 1)
OPEN_END_DATE = date(9999, 12, 31)


def build_versions(
    members: DataFrame, changes: DataFrame, key: str, attribute: str
) -> DataFrame:
    """Build contiguous, non-overlapping versions from each dimension member's changes.

    ``members`` has one row per ``key`` with its ``attribute``. ``changes`` has one row per ``key``
    and ``change_date`` with ``old_value`` and ``new_value``, which limits a history to one change per
    day. Version 1 uses the first change's old value, or the member's own value if it has no changes.
    Changes with a null date or no matching member are ignored.
    """
    initial_values = members.selectExpr(key, f"{attribute} AS new_value")
    valid_changes = changes.selectExpr(
        key, "change_date", "old_value", "new_value"
    ).dropna(subset=[key, "change_date"])
    history_window = f"OVER (PARTITION BY {key} ORDER BY change_date NULLS FIRST)"
    return (
        initial_values.unionByName(valid_changes, allowMissingColumns=True)
        .selectExpr(
            "*",
            f"row_number() {history_window} AS version_no",
            f"lead(change_date) {history_window} AS next_change",
            f"lead(old_value) {history_window} AS replaced_value",
            f"first(change_date IS NULL) {history_window} AS is_member",
        )
        .filter("is_member")
        .selectExpr(
            key,
            "version_no",
            f"if(version_no = 1 AND next_change IS NOT NULL, replaced_value, new_value) AS {attribute}",
            f"coalesce(change_date, DATE '{MIN_EFFECTIVE_DATE}') AS effective_date",
            f"coalesce(date_sub(next_change, 1), DATE '{OPEN_END_DATE}') AS end_date",
            "CAST(next_change IS NULL AS INT) AS is_current",
        )
    )


def merge_versions(
    versions: DataFrame, changes: DataFrame, key: str, attribute: str
) -> DataFrame:
    """Merge ``changes``, including late-arriving ones, into the existing ``versions``.

    Only the histories of changed members are rebuilt. An incoming change overwrites an existing one
    with the same key and date, so the merge is idempotent.
    """
    changed_keys = changes.select(key).distinct()
    unaffected = join_lookup(versions, changed_keys, [key], how="left_anti")
    affected = join_lookup(versions, changed_keys, [key], how="left_semi")
    existing_changes = affected.select(
        key,
        "version_no",
        F.col("effective_date").alias("change_date"),
        F.lag(attribute)
        .over(Window.partitionBy(key).orderBy("version_no"))
        .alias("old_value"),
        F.col(attribute).alias("new_value"),
        F.lit(True).alias("_is_known"),
    )
    all_changes = (
        changes.select(
            key,
            "change_date",
            "old_value",
            "new_value",
            F.lit(False).alias("_is_known"),
        )
        .unionByName(
            existing_changes.filter(F.col("version_no") > 1).drop("version_no")
        )
        .transform(keep_first, [key, "change_date"], prefer=["_is_known"])
    )
    rebuilt = build_versions(
        affected.filter(F.col("version_no") == 1), all_changes, key, attribute
    )
    return rebuilt.unionByName(unaffected.select(*rebuilt.columns))
