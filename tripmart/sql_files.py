"""Load the DuckDB reference SQL that defines each query's expected result.

Each package stores the statements in its ``sql`` folder, one file per result, and the tests compare the Spark
queries against them. A ``-- uses: plans.silver_trips, ...`` directive lists dependencies, which are prepended
as common table expressions; ``raw_trips=plans.csv_rows`` substitutes a statement for a table. An
``-- insert: plans.silver_trips`` directive inlines that statement as a subquery over the tables in scope.
"""

from __future__ import annotations

import re
from importlib.resources import files


def load_sql(name: str) -> str:
    """Load the self-contained statement for ``name``, given as ``package.result``."""
    return with_dependencies(_read_sql_file(name))


def with_dependencies(statement: str) -> str:
    """Return ``statement`` with its direct and transitive dependencies prepended as CTEs."""
    statement = re.sub(
        r"-- insert: (\S+)",
        lambda match: f"SELECT * FROM (\n{load_sql(match[1])})",
        statement,
    )
    dependencies: dict[str, str] = {}
    _collect_dependencies(statement, dependencies)
    if not dependencies:
        return statement
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"


def _collect_dependencies(statement: str, dependencies: dict[str, str]) -> None:
    directives = " ".join(re.findall(r"^-- uses:(.*)", statement, re.MULTILINE))
    for alias, name, result_name in re.findall(r"(?:(\w+)=)?(\w+\.(\w+))", directives):
        if (alias or result_name) not in dependencies:
            sql = _read_sql_file(name)
            _collect_dependencies(sql, dependencies)
            dependencies[alias or result_name] = sql


def _read_sql_file(name: str) -> str:
    package, result_name = name.split(".")
    return (files("tripmart") / package / "sql" / f"{result_name}.sql").read_text(
        encoding="utf-8"
    )
