"""Reference SQL that states what a report returns, for checking it in another engine.

Each file in ``sql/`` is named for the report it describes and reads the raw tables
under their own names (``movie_catalog``, ``kv_ops_log``, ...).
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files("cinemetric.plans").joinpath("sql", f"{name}.sql").read_text("utf-8")


def reference_sql_names() -> list[str]:
    folder = resources.files("cinemetric.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
