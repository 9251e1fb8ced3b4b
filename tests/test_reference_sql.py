"""Every query that has reference SQL returns the same rows as DuckDB running it.

Run on the 0.01 sample and on the small table copy with NULLs, repeated rows
and repeated keys.
"""

from __future__ import annotations

import pytest

from reference import compare, duckdb_result
from tidemark.plans import jobs
from tidemark.plans.sql import available
from tidemark.streaming import jobs as streams


def _query(name: str):
    return getattr(jobs, name, None) or getattr(streams, name)


# The day-at-a-time job runs one Spark job per live day (about 600), so it is
# checked on the smallest sample, whose live phase spans the same days.
PER_DAY_LOOP = {"daily_incremental_crossover"}
CASES = [(n, f) for n in available() for f in (("sf0.001",) if n in PER_DAY_LOOP else ("sf0.01", "odd"))]


@pytest.mark.parametrize("name,folder", CASES)
def test_matches_reference_sql(spark, data_dir, folder, name):
    tables_dir = f"{data_dir}/{folder}"
    expected = duckdb_result(tables_dir, name)
    problems = compare(_query(name)(spark, tables_dir), expected)
    assert not problems, "\n".join(problems)
