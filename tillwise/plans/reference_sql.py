"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

``model_chain.sql`` holds the shared CTEs from raw tables to usable sales; each
``<job>.sql`` continues that WITH clause with the job's final SELECT.
"""

from __future__ import annotations

from importlib import resources

_FOLDER = resources.files("tillwise.plans") / "sql"
_CHAIN = "model_chain.sql"


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in _FOLDER.iterdir() if p.name.endswith(".sql") and p.name != _CHAIN)


def with_model_chain(body: str) -> str:
    """A statement made of the shared CTEs followed by ``body`` (a final SELECT, or more CTEs and one)."""
    return f"{(_FOLDER / _CHAIN).read_text()}\n{body}"


def reference_sql(name: str) -> str:
    """The full statement for job ``name``: shared CTEs followed by its own SQL."""
    return with_model_chain((_FOLDER / f"{name}.sql").read_text())
