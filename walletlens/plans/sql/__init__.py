"""Reference SQL (DuckDB dialect) stating what each exact query returns.

Each query has a ``<name>.sql`` file holding its final SELECT; the shared
definitions live in ``prelude.sql``. Tests run the SQL over the raw tables
registered as views and compare the result with the Spark query.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql") and p.name != "prelude.sql"
    )


def reference_sql(name: str) -> str:
    """Complete, standalone reference SQL of query ``name``."""
    folder = resources.files(__name__)
    prelude = (folder / "prelude.sql").read_text()
    final = (folder / f"{name}.sql").read_text()
    if final.lstrip().upper().startswith("WITH "):
        final = final.lstrip()[5:]
        return f"WITH {prelude},\n{final}"
    return f"WITH {prelude}\n{final}"
