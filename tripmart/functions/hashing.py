"""Row hashes and aggregate checksums."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.functions.quoting import identifier


def row_hash(columns: Iterable[str]) -> Column:
    """Return a 64-bit hash that, unlike plain ``xxhash64``, distinguishes (1, null) from (null, 1)."""
    return F.expr(row_hash_sql(columns))


def row_hash_sql(columns: Iterable[str]) -> str:
    """Return the SQL expression for ``row_hash``."""
    hash_args = ", ".join(
        f"isnull({name}), {name}" for name in map(identifier, columns)
    )
    return f"xxhash64({hash_args})"


def checksum(columns: Iterable[str]) -> Column:
    """Return an order-independent checksum over a group of distinct rows."""
    return F.bit_xor(row_hash(columns))
