"""Expected-result SQL of the batch queries, for checking them against DuckDB.

Each query's result is stated independently in DuckDB SQL under ``sql/``:
``payments_and_ticks.sql`` parses the raw tables (registered as views under
their table names) and the per-query files build on it.  Tests run the
statement in DuckDB and compare with the Spark job.
"""

from __future__ import annotations

from importlib import resources

_PRELUDE = "payments_and_ticks"


def _read(name: str) -> str:
    return resources.files("paytally.plans").joinpath("sql", f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the queries that have expected-result SQL."""
    folder = resources.files("paytally.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and p.name[:-4] != _PRELUDE)


def expected_sql(name: str) -> str:
    """The full DuckDB statement giving the expected result of query ``name``."""
    return f"WITH {_read(_PRELUDE).strip()}\nSELECT * FROM (\n{_read(name).strip()}\n)"
