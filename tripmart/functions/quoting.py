"""Quote and escape SQL identifiers and string literals."""

from __future__ import annotations

from collections.abc import Iterable


def identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> str:
    """Return ``names`` as a comma-separated list of quoted identifiers."""
    return ", ".join(map(identifier, names))


def quote_string(value: str | None) -> str:
    """Return ``value`` as an escaped SQL string literal, or ``NULL`` for ``None``."""
    return (
        "NULL"
        if value is None
        else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )
