"""DuckDB SQL stating what a query returns, over the tables as named views.

Each ``sql/<query>.sql`` file computes the same result as the query of that
name in :mod:`listinglake.plans.table_queries`, independently of Spark; the
tests run both and compare them.
"""

from __future__ import annotations

from importlib import resources


def sql_for(name: str) -> str:
    return resources.files("listinglake.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def all_sql() -> dict[str, str]:
    folder = resources.files("listinglake.plans").joinpath("sql")
    return {entry.name[:-4]: entry.read_text(encoding="utf-8")
            for entry in folder.iterdir() if entry.name.endswith(".sql")}
