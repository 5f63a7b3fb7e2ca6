"""Join operators that handle large lookup tables and skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.hashing import row_hash
from tripmart.functions.quoting import identifier
from tripmart.operators.sizes import (
    is_small,
    compute_table_stats,
    get_small_table_threshold,
    table_bytes,
)
from tripmart.sources.scratch import stage_if_shuffled

VERSIONS_PER_PAGE = 64


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: str = "TRUE",
) -> DataFrame:
    """Join ``df`` to ``lookup`` on the shared ``keys`` columns and an additional SQL ``condition``.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. Null keys never match. A lookup
    within the size threshold is broadcast to avoid shuffling ``df``. Otherwise both sides are
    shuffled, and hot keys are salted to spread their rows across tasks.
    """
    lookup, stats = compute_table_stats(lookup, size=table_bytes(lookup))
    return _join_by_size(
        df,
        lookup,
        stats["size"] <= get_small_table_threshold(df.sparkSession),
        keys,
        how,
        condition,
    )


def join_reference_table(
    df: DataFrame, reference_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a bounded-size reference table, such as the zones, letting Spark choose the join strategy."""
    return _join(df, reference_df, keys, how, "=", "TRUE")


def join_one_to_one(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join with null-safe equality. Both sides must be unique on ``keys``, which rules out key skew."""
    return _join(left, right, keys, how, "<=>", "TRUE")


def filter_by_key_hash(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Keep rows whose key hash appears in ``keys_df``, or exclude them with ``left_anti``.

    Null keys compare equal. Only hashes are broadcast, so ``df`` avoids a shuffle even with millions of
    filter keys. A hash collision can match an extra key, in which case all rows for that key match.
    """
    hashes = keys_df.select(row_hash(keys).alias("_key_hash"))
    hashed = df.withColumn("_key_hash", row_hash(keys))
    broadcast = is_small(hashes)
    return _join_by_size(
        hashed,
        hashes if broadcast else hashes.distinct(),
        broadcast,
        ["_key_hash"],
        how,
    ).drop("_key_hash")


def _join_by_size(
    df: DataFrame,
    lookup: DataFrame,
    broadcast: bool,
    keys: Sequence[str],
    how: str,
    condition: str = "TRUE",
) -> DataFrame:
    if broadcast:
        return _join(df, lookup.hint("broadcast"), keys, how, "=", condition)
    return _join(
        *_salt_hot_keys(df, lookup, keys), [*keys, "_salt"], how, "=", condition
    ).drop("_salt")


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    eq_op: str,
    condition: str,
) -> DataFrame:
    aliases = {key: f"_key_{position}" for position, key in enumerate(keys)}
    key_condition = " AND ".join(
        f"{identifier(key)} {eq_op} {alias}" for key, alias in aliases.items()
    )
    joined = left.join(
        right.withColumnsRenamed(aliases),
        F.expr(f"{key_condition} AND ({condition})"),
        how,
    )
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def _salt_hot_keys(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt`` to both sides, spreading hot keys across salt values and using 0 for all other keys.

    A key is hot if it alone could fill half a shuffle partition, so there are at most twice as many hot
    keys as partitions. Only their lookup rows are replicated. Detecting them takes an extra scan of the
    key columns, so ``df`` is staged if its plan has a shuffle. The salt is based on the input partition
    id, which distributes even identical rows and is stable across task retries.
    """
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df = stage_if_shuffled(df)
    key_hash = F.xxhash64(*keys)
    hot_keys = (
        df.groupBy(key_hash).count().filter(F.col("count") * 2 * n_salts > df.count())
    )
    is_hot = key_hash.isin([hash_value for hash_value, _ in hot_keys.collect()])
    all_salts = F.sequence(F.lit(0), F.when(is_hot, n_salts - 1).otherwise(0))
    return (
        df.withColumn(
            "_salt", F.when(is_hot, F.spark_partition_id() % n_salts).otherwise(0)
        ),
        lookup.withColumn("_salt", F.explode(all_salts)).hint("merge"),
    )


def join_as_of(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    as_of_date: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``value_cols`` from the version of ``key`` in effect on ``as_of_date``, or nulls if none matches.

    ``versions`` must have ``version_no`` and inclusive, non-overlapping ``effective_date`` to ``end_date``
    ranges, so the join cannot fan out. A plain range join would compare each row with every version
    of its key. To avoid that, long histories are split into pages: each row is matched to a page
    first, then to a version within that page.
    """
    date_condition = f"_from <= {as_of_date} AND {as_of_date} <= _until"
    page_sql = f"(version_no - 1) div {VERSIONS_PER_PAGE} AS _page"
    paged = versions.selectExpr(
        key, *value_cols, page_sql, "effective_date AS _from", "end_date AS _until"
    )
    paged, stats = compute_table_stats(
        paged, size=table_bytes(paged), last_page=F.max("_page")
    )
    broadcast = stats["size"] <= get_small_table_threshold(df.sparkSession)
    if stats["last_page"]:
        page_bounds = (F.expr("min(_from) AS _from"), F.expr("max(_until) AS _until"))
        later_pages = paged.filter("_page > 0").groupBy(key, "_page").agg(*page_bounds)
        df = (
            _join_by_size(df, later_pages, broadcast, [key], "left", date_condition)
            .drop("_from", "_until")
            .fillna({"_page": 0})
        )
    join_keys = [key, "_page"] if stats["last_page"] else [key]
    return _join_by_size(df, paged, broadcast, join_keys, "left", date_condition).drop(
        "_page", "_from", "_until"
    )
