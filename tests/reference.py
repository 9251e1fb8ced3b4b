"""Compare a Spark result with the reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

from tidemark.plans.sql import reference_sql

TABLES = ("instruments", "daily_bars", "feed_payloads", "quote_ticks")


def duckdb_result(tables_dir: str, name: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    table = con.sql(reference_sql(name)).to_arrow_table()
    return table.to_pandas(date_as_object=True, types_mapper=None)


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)) and v and isinstance(v[0], tuple):
        return tuple(sorted((k, _norm(x)) for k, x in v))
    if hasattr(v, "item"):
        return _norm(v.item())
    if v is pd.NaT:
        return None
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.astype(object).itertuples(index=False, name=None)]


def _key(row):
    return tuple((x is None, str(round(x, 6)) if isinstance(x, float) else str(x)) for x in row)


def _same(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        return a.date() == b
    if isinstance(b, dt.datetime) and isinstance(a, dt.date) and not isinstance(a, dt.datetime):
        return b.date() == a
    return a == b


def compare(spark_df, expected: pd.DataFrame, max_report: int = 5) -> list[str]:
    """Differences between the Spark rows and the expected rows, compared as multisets."""
    got = spark_df.toPandas()
    problems = []
    if list(got.columns) != list(expected.columns):
        return [f"columns differ: {list(got.columns)} vs {list(expected.columns)}"]
    a, b = sorted(_rows(got), key=_key), sorted(_rows(expected), key=_key)
    if len(a) != len(b):
        problems.append(f"row count {len(a)} vs {len(b)}")
    for ra, rb in zip(a, b):
        if len(problems) >= max_report:
            break
        if not all(_same(x, y) for x, y in zip(ra, rb)):
            problems.append(f"spark {ra} != sql {rb}")
    return problems
