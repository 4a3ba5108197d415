"""DuckDB statements that state what a query returns, for tests against the Spark jobs.

Each file is named after the query it describes and reads the source tables
registered as views under their own names (riders, drivers, vehicles, rides,
lender_pages, lender_stats).
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of ``<name>.sql`` in this folder."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
