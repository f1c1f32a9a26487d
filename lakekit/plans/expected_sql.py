"""DuckDB statements of the rows each job must return, one ``<job>.sql`` file per job.

They read the tables as views named after the tables and serve as independent checks
of the Spark plans.
"""

from __future__ import annotations

from importlib import resources


def expected_sql() -> dict[str, str]:
    folder = resources.files("lakekit.plans").joinpath("sql")
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
