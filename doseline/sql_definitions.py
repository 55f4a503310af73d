"""Reference implementations of the queries in plain DuckDB SQL.

Each definition specifies a query's result as simply as possible, ignoring scalability, and the tests compare the Spark
job against it. Definitions live in the ``sql`` folder next to the query and read the dataset's tables by name. Run
timestamp and free-text columns are omitted.

A ``-- uses: a, b`` line declares dependencies on other definitions, which can then be read as tables. ``a_over_b``
evaluates definition ``a`` with the rows of ``b`` in place of the raw table.
"""

import re
from pathlib import Path

_USES = re.compile("^-- uses: (.+)$", re.MULTILINE)


def sql_definition(name: str) -> str:
    """Build a self-contained SQL statement for the named definition, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}
    _collect_with_dependencies(name, ctes)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )


def _collect_with_dependencies(name: str, ctes: dict[str, str]) -> None:
    """Recursively add a definition to ``ctes``, dependencies first."""
    if name in ctes:
        return
    base_name, _, raw_source = name.partition("_over_")
    if raw_source:
        deps, sql = (
            [raw_source],
            f"WITH raw_vaccinations AS (FROM {raw_source}) FROM ({sql_definition(base_name)})",
        )
    else:
        (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
        sql = path.read_text(encoding="utf-8")
        deps = [dep for line in _USES.findall(sql) for dep in line.split(", ")]
    for dep in deps:
        _collect_with_dependencies(dep, ctes)
    ctes[name] = sql
