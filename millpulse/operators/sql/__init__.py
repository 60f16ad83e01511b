"""Reference SQL for the fleet queries, one ``<query>.sql`` file each.

Each file states what its query returns in plain SQL over the fleet tables as
views under their own names (DuckDB dialect). The test-suite runs them beside
the Spark jobs and compares the rows.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
