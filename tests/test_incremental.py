"""The day-at-a-time live phase: resumes where it stopped and matches a brute-force replay."""

from __future__ import annotations

import datetime as dt
import glob
import json
from fractions import Fraction

from pyspark.sql import types as T

import pytest

from tidemark.plans import jobs
from tidemark.sources import tables

STATE_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("hist_units", T.ArrayType(T.LongType())),
        T.StructField("hist_regime", T.IntegerType()),
    ]
)
BAR_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("bar_date", T.DateType()),
        T.StructField("close", T.DoubleType()),
    ]
)
CUTOFF = dt.date(2024, 1, 1)
DAYS = [CUTOFF + dt.timedelta(days=i) for i in (1, 2, 3, 6, 7, 8, 9)]


def _history():
    # A: a full 40-slot tail drifting down, seeded higher, so early live bars can sell.
    a = [int((100 - i * 0.5) * 1_000_000) for i in range(40)]
    # B: a short tail with a missing day and no seed (too little history to compare).
    b = [10_000_000, None, 10_500_000]
    return [("A", a, 1), ("B", b, None)]


def _bars():
    rows = []
    for i, d in enumerate(DAYS):
        rows.append(("A", d, 120.0 + 3 * i if i % 3 else 70.0 + i))
        if i != 2:
            rows.append(("B", d, 10.25 + (i % 2) * 0.5))
        if i >= 3:
            # C first appears in the live phase, with no stored state.
            rows.append(("C", d, 50.0 - i))
    return rows


def _replay(history, bars, fast=11, slow=41):
    """Decisions by replaying every bar in day order with plain Python and exact fractions."""
    units = {s: list(u) for s, u, _ in history}
    regime = {s: r for s, _, r in history}
    out = {}
    for symbol, day, close in sorted(bars, key=lambda r: (r[1], r[0])):
        tail = units.get(symbol, []) + [round(close * 1_000_000)]
        units[symbol] = tail[-(slow - 1):]

        def mean(rows):
            vals = [u for u in tail[-rows:] if u is not None]
            return Fraction(sum(vals), len(vals)) if vals else None

        f, s = mean(fast), mean(slow)
        cmp = None if f is None or s is None else (f > s) - (f < s)
        before = regime.get(symbol)
        after = cmp if cmp else before
        regime[symbol] = after
        action = "buy" if (before, after) == (-1, 1) else "sell" if (before, after) == (1, -1) else "hold"
        name = {1: "higher", -1: "lower"}.get(after)
        out[(symbol, day)] = (close, None if f is None else float(f) / 1_000_000, cmp, name, action)
    return out


def test_each_day_reads_one_file(spark, scratch):
    """Made-up payloads of 16 symbols on two days."""
    symbols, days = [f"S{i}" for i in range(16)], DAYS[:2]
    text = lambda s, d: json.dumps({"symbol": s, "date": d.isoformat(), "close": 10.0})
    payloads = [(i, dt.datetime(2024, 2, 1), "feed-a", text(s, d)) for i, (s, d) in enumerate((s, d) for s in symbols for d in days)]
    own = {
        "instruments": [(s, None, None, "VNA", "USD", dt.date(2000, 1, 1), 2) for s in symbols],
        "daily_bars": [(s, dt.date(2023, 12, 1), 9.0, 1, dt.datetime(2023, 12, 2)) for s in symbols],
        "feed_payloads": payloads,
    }
    for name, rows in own.items():
        spark.createDataFrame(rows, tables.SCHEMAS[name]).write.parquet(f"{scratch}/{name}.parquet")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = jobs.daily_incremental_crossover(spark, scratch, run_dir=scratch + "/run").count()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert got == 32
    assert len(glob.glob(f"{scratch}/run/kept-*/bar_date=*/*.parquet")) == 2
