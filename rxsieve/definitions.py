"""Reference SQL definitions of the queries, to be run in DuckDB over the input tables.

They favour clarity over scalability, and the tests compare the output of the Spark jobs against them.
A file that starts with ``-- uses: a, b`` can reference the results of those files as tables.
"""

import re
from importlib.resources import files
from importlib.resources.abc import Traversable

_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def _get_sql_files() -> dict[str, Traversable]:
    sql_dirs = (
        files(package) / "sql" for package in ("rxsieve.plans", "rxsieve.streaming")
    )
    return {
        file.name.removesuffix(".sql"): file
        for sql_dir in sql_dirs
        for file in sql_dir.iterdir()
    }


def list_definition_names() -> list[str]:
    """Return the names of all definitions, including the intermediate results shared between queries."""
    return sorted(_get_sql_files())


def get_sql_definition(name: str) -> str:
    """Return a self-contained SQL statement for the query ``name``, with its dependencies as CTEs."""
    sql_files = _get_sql_files()
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        for dependencies in _USES_DIRECTIVE_PATTERN.findall(sql):
            for dependency in dependencies.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
