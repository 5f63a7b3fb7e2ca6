"""Surrogate key generation: sequential keys for dimensions and stable hash keys for facts."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.hashing import row_hash
from tripmart.functions.quoting import quote_string
from tripmart.operators.joins import join_lookup
from tripmart.sources.scratch import stage, stage_if_shuffled


def position_in_partition() -> Column:
    """Return the 1-based row number within a partition, from the low 33 bits of ``monotonically_increasing_id``."""
    return F.expr(f"(monotonically_increasing_id() & {2**33 - 1}) + 1")


def add_row_number_single_partition(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Number rows like ``add_row_number``, but in one task. Use for bounded-size tables, such as the zones."""
    return (
        df.coalesce(1)
        .sortWithinPartitions(*order_by)
        .withColumn(output_col, position_in_partition())
    )


def add_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number as ``output_col``. ``order_by`` must be unique; nulls sort first.

    Rows are range-partitioned, sorted and numbered in parallel. Each partition is then offset by
    the row count of all preceding partitions.
    """
    partitioned = stage(
        _range_partition(df, order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(output_col, position_in_partition())
    )
    return partitioned.withColumn(
        output_col, _partition_offset(partitioned, F.count("*")) + F.col(output_col)
    ).drop("_range")


def with_running_sum(
    df: DataFrame, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add a running sum of ``value_col`` as ``output_col``, using range partitions. ``order_by`` must be unique."""
    partitioned = stage(_range_partition(df, order_by))
    local_sum = F.sum(value_col).over(Window.partitionBy("_range").orderBy(*order_by))
    return partitioned.withColumn(
        output_col, _partition_offset(partitioned, F.sum(value_col)) + local_sum
    ).drop("_range")


def with_hash_key(
    df: DataFrame,
    keys: Sequence[str],
    output_col: str,
    seniority: Sequence[Column | str] = (),
    spare_bits: int = 4,
    copies: DataFrame | None = None,
    taken: DataFrame | None = None,
) -> DataFrame:
    """Add a unique 64-bit surrogate key as ``output_col``. ``df`` must be unique on ``keys``.

    The high bits are a hash of ``keys``, so the value is stable as other rows are inserted or deleted.
    Collisions are expected at billions of rows. The low ``spare_bits`` resolve them by numbering colliding
    rows by ``seniority`` and then by key, skipping the ``output_col`` values already present in ``taken``.

    Collision detection shuffles only hashes. If ``copies`` is given, it is scanned for them instead of
    ``df``. It should be cheaper to read and contain the same keys, with duplicates allowed.
    """
    hash_cols = {
        "_hash": F.shiftleft(row_hash(keys), spare_bits),
        "_check": row_hash([*keys, *keys]),
    }
    existing_keys = (
        df.select(F.lit(0).cast("long").alias(output_col)).limit(0)
        if taken is None
        else taken
    ).selectExpr(
        f"shiftleft(shiftright({output_col}, {spare_bits}), {spare_bits}) AS _hash",
        f"{output_col} AS _check",
    )
    all_hashes = (
        (df if copies is None else copies)
        .withColumns(hash_cols)
        .select(*hash_cols)
        .union(existing_keys)
    )
    collisions = (
        all_hashes.groupBy("_hash")
        .agg(F.expr("min(_check) != max(_check) AS shared"))
        .filter("shared")
        .select("_hash")
    )
    # Without ``copies`` the keys are unique, so counting hashes can rule out collisions without using ``_check``.
    candidates = (
        all_hashes.groupBy("_hash").count().filter("count > 1")
        if copies is None
        else collisions
    )
    if candidates.count() == 0:
        return df.withColumn(output_col, hash_cols["_hash"])

    hashed = stage_if_shuffled(df).withColumns(hash_cols)
    collisions = stage(collisions)
    used_keys = (
        existing_keys.join(collisions, "_hash", "left_semi")
        .groupBy("_hash")
        .agg(F.expr("array_agg(_check) AS _used"))
    )
    free_key_sql = "element_at(array_except(sequence(_hash, _hash + _rank + size(_used) - 1), _used), _rank)"
    error_message = quote_string(f"too many rows share one hash of {', '.join(keys)}")
    resolved_keys = stage(
        join_lookup(hashed, collisions, ["_hash"], "left_semi")
        .withColumn(
            "_rank",
            F.row_number().over(Window.partitionBy("_hash").orderBy(*seniority, *keys)),
        )
        .join(used_keys, "_hash", "left")
        .withColumn("_used", F.coalesce("_used", F.array()))
        .selectExpr(
            *hash_cols,
            f"if(_rank + size(_used) <= {2**spare_bits}, {free_key_sql}, raise_error({error_message})) AS {output_col}",
        )
    )
    return (
        join_lookup(hashed, resolved_keys, list(hash_cols))
        .withColumn(output_col, F.coalesce(output_col, "_hash"))
        .drop(*hash_cols)
    )


def _range_partition(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition ``df``. Boundaries are sampled, so the result must be staged before it is reused."""
    # Set the partition count explicitly, or AQE would coalesce partitions based on their compressed size.
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n_partitions, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )


def _partition_offset(partitioned: DataFrame, aggregate: Column) -> Column:
    """Sum ``aggregate`` over all ranges preceding the row's range. There is one range per shuffle partition."""
    totals = dict(partitioned.groupBy("_range").agg(aggregate).collect())
    offsets = accumulate(
        (
            totals.get(partition_id) or 0
            for partition_id in range(max(totals, default=0))
        ),
        initial=0,
    )
    return F.expr(f"array({', '.join(map(str, offsets))})[_range]")
