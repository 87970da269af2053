"""Reference implementations of the jobs in DuckDB SQL, over views named after the datasets.

Each package stores its statements in its ``sql`` directory. A statement named after a query
computes that query's full result; the others compute the exact values behind an estimate or model.
They are written for clarity rather than scale, and the tests validate the Spark jobs against them.
Any statement may use the CTEs in ``sql/common_tables.sql``.
"""

from collections.abc import Callable
from importlib.resources import files


def load_statement(package: str, name: str) -> str | None:
    """Load a package's SQL statement with the common CTEs prepended, or None if not found."""
    sql_file = files(package) / "sql" / f"{name}.sql"
    if not sql_file.is_file():
        return None
    cte_file = files(__package__) / "sql" / "common_tables.sql"
    return f"{cte_file.read_text('utf-8')}\nSELECT * FROM (\n{sql_file.read_text('utf-8')})"


def get_query_sql(query: Callable) -> str | None:
    """Return a query function's reference SQL, or None for estimates and model outputs."""
    package = query.__module__.rpartition(".")[0]
    return load_statement(package, query.__name__) if package else None
