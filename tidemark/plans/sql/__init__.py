"""Reference SQL (DuckDB dialect) stating what each query returns.

``common.sql`` holds shared definitions as a list of CTEs over the raw tables
``instruments``, ``daily_bars``, ``feed_payloads`` and ``quote_ticks``; each
``<query>.sql`` is a SELECT over those tables and definitions. The tests run
both the Spark query and this SQL on the same tables and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def _text(name: str) -> str:
    return resources.files(__name__).joinpath(name).read_text()


def available() -> list[str]:
    return sorted(
        p.name[:-4]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql") and p.name != "common.sql"
    )


def reference_sql(name: str) -> str:
    """The complete statement for ``name``: the shared CTEs, then the query."""
    return f"WITH {_text('common.sql').strip()}\nSELECT * FROM (\n{_text(name + '.sql').strip()}\n)"
