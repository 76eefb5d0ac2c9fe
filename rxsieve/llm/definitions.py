"""Reference DuckDB SQL for some of the corpus jobs. The tests check the Spark results against these queries."""

from importlib.resources import files


def get_sql_definition(job_name: str) -> str:
    """Return the reference SQL for the function named ``job_name`` in ``queries``."""
    return (files("rxsieve.llm") / "sql" / f"{job_name}.sql").read_text(
        encoding="utf-8"
    )
