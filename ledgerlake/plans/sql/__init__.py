"""DuckDB statements of what some queries return, over the feed tables registered as views.

Each ``<query>.sql`` file states one query's result in plain SQL, so the
Spark plan can be checked against an independent engine.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def all_statements() -> dict[str, str]:
    return {n: load(n) for n in available()}
