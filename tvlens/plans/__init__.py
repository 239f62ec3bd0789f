"""End-to-end jobs over a folder of tables (``<root>/<name>.parquet``).

Every job is a function ``(spark, root) -> DataFrame``; jobs with side effects (files, tables,
a database) also take where to write, defaulting to a new folder under the session's
checkpoint folder.
"""

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def result_sql(name: str) -> str | None:
    """Plain SQL (DuckDB dialect) stating what job ``name`` returns, when it can be stated in SQL.

    The SQL reads the tables as views named after them; it is used to check the Spark jobs.
    """
    path = _SQL_DIR / f"{name}.sql"
    return path.read_text() if path.exists() else None


def result_sql_names() -> list[str]:
    """Names of the jobs whose result is stated in SQL."""
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
