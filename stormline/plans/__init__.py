"""Runnable jobs: each takes a session and the folder holding the tables.

A job reads the tables it needs with declared schemas and returns a lazy
DataFrame; nothing is collected.  Jobs with side effects (loads, exports,
streams) write under the session's checkpoint folder.
"""

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB statement that states what job ``name`` returns, over tables as views."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Jobs that come with a reference statement."""
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )
