"""Reference SQL: what a query returns, stated in plain SQL over the tables.

Each ``<query>.sql`` file beside a job's code states that job's result with
its standard parameters, in SQL that DuckDB runs over the input tables
registered as views under their names. Tests compare the Spark jobs with it.
Only jobs whose result is approximate (estimated counts and quantiles) have
no file; their tests check the stated error bounds instead.

Rule validation and tiers are long; files that need them write
``{{rule_tiers}}`` inside their ``WITH`` clause, and that placeholder is
replaced by the common definitions in ``plans/rule_tiers.sql.inc``.
"""

from __future__ import annotations

from importlib import resources

SQL_PACKAGES = ("lethe.plans", "lethe.operators", "lethe.sources", "lethe.streaming")
INCLUDES = {"{{rule_tiers}}": ("lethe.plans", "rule_tiers.sql.inc")}


def _include(text: str) -> str:
    for marker, (package, name) in INCLUDES.items():
        if marker in text:
            text = text.replace(marker, resources.files(package).joinpath(name).read_text().strip())
    return text


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL for every query that has a reference."""
    out = {}
    for package in SQL_PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[: -len(".sql")]] = _include(entry.read_text())
    return dict(sorted(out.items()))
