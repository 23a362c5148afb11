"""Result SQL kept beside the jobs: one ``<query>.sql`` file per query.

Each file states in plain SQL (DuckDB dialect, the input tables registered as
views under their names) what the Spark job of the same name returns.  The
tests run both and compare the rows.
"""

from __future__ import annotations

from importlib import resources


PACKAGES = ("rillet.plans", "rillet.streaming")


def result_sql(name: str) -> str | None:
    """The result SQL of query ``name``, or None when it has none."""
    for package in PACKAGES:
        path = resources.files(package).joinpath(f"{name}.sql")
        if path.is_file():
            return path.read_text(encoding="utf-8")
    return None


def names_with_result_sql() -> list[str]:
    return sorted(p.name[:-4] for package in PACKAGES for p in resources.files(package).iterdir()
                  if p.name.endswith(".sql"))
