"""Hand-computed cases for calendars, fills, frames, transitions, baskets and decoding.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tidemark.operators import align, indicators
from tidemark.plans import crossover as xo
from tidemark.sources import feed

D = dt.date


def _bars(spark, rows):
    return spark.createDataFrame(rows, "symbol string, bar_date date, close double")


def _instruments(spark, rows):
    return spark.createDataFrame(
        [(s, b, None, "VNA", "USD", D(2000, 1, 1), 2) for s, b in rows],
        "symbol string, basket string, name string, exchange string, currency string, listed_on date, price_decimals int",
    )


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(float(a) - float(b)) < 1e-9


def test_calendar_fill_and_fast_average(spark):
    bars = _bars(
        spark,
        [
            ("A", D(2023, 1, 12), 10.0),
            ("A", D(2023, 1, 13), 11.0),
            ("A", D(2023, 1, 17), 14.0),
            ("B", D(2023, 1, 13), 20.0),
            ("B", D(2023, 1, 17), 22.0),
            ("B", D(2023, 1, 18), 23.0),
        ],
    )
    inst = _instruments(spark, [("A", "AB"), ("B", "AB")])
    spine = align.calendar_spine(bars, inst, "2023-01-11")
    filled = align.forward_fill(align.calendar_align(bars, spine), 1)
    out = indicators.sma_column(filled, "sma_fast", 11).orderBy("symbol", "bar_date").collect()
    got = {(r.symbol, r.bar_date.day): (r.close, r.sma_fast) for r in out}
    n = None
    expect = {
        "A": [(n, n), (10, 10), (11, 10.5), (11, 32 / 3), (n, 32 / 3), (n, 32 / 3), (14, 11.5), (14, 12)],
        "B": [(n, n), (n, n), (20, 20), (20, 20), (n, 20), (n, 20), (22, 62 / 3), (23, 21.25)],
    }
    for sym, values in expect.items():
        for day, (c, m) in zip(range(11, 19), values):
            gc, gm = got[(sym, day)]
            assert _close(gc, c) and _close(gm, m), (sym, day, gc, gm)
    assert align.calendar_spine(bars, inst, "2023-01-19").count() == 0


@pytest.mark.parametrize(
    "rows_fast,rows_slow,expect",
    [
        (11, 41, {1: (1, 1), 11: (6, 6), 12: (7, 6.5), 41: (36, 21), 42: (37, 22), 50: (45, 30)}),
        (10, 40, {1: (1, 1), 11: (6.5, 6), 12: (7.5, 6.5), 41: (36.5, 21.5), 42: (37.5, 22.5), 50: (45.5, 30.5)}),
    ],
)
def test_frame_widths(spark, rows_fast, rows_slow, expect):
    start = D(2023, 1, 1)
    bars = _bars(spark, [("S", start + dt.timedelta(days=i), float(i + 1)) for i in range(50)])
    out = indicators.indicators(bars, rows_fast, rows_slow).orderBy("bar_date").collect()
    for row_no, (fast, slow) in expect.items():
        r = out[row_no - 1]
        assert _close(r.sma_fast, fast) and _close(r.sma_slow, slow), (row_no, r)


def _g3_inputs(spark):
    hist = _bars(spark, [("AAA", D(2023, 1, 1) + dt.timedelta(days=i), 100.0) for i in range(41)])
    prices = [110.0] * 5 + [90.0] * 15 + [120.0] * 15
    live = _bars(spark, [("AAA", D(2023, 2, 11) + dt.timedelta(days=i), p) for i, p in enumerate(prices)])
    return hist, live


def test_end_to_end_decisions_and_messages(spark):
    hist, live = _g3_inputs(spark)
    seed = xo.regime_seed(xo.history_indicators(hist)).collect()
    assert [(r.bar_date, r.regime) for r in seed] == [(D(2023, 2, 10), "lower")]
    decided = xo.decide_live(hist, live)
    rows = {r.bar_date: r for r in xo.signal_messages(decided).join(decided, ["symbol", "bar_date"]).collect()}
    assert len(rows) == 35
    checks = {
        D(2023, 2, 11): (Fraction(1110, 11), Fraction(4110, 41), "higher", "2023-02-11 buy aaa"),
        D(2023, 2, 20): (100, 100, "higher", "No trade recommended"),
        D(2023, 2, 21): (Fraction(1090, 11), Fraction(4090, 41), "lower", "2023-02-21 sell aaa"),
        D(2023, 3, 6): (Fraction(1110, 11), Fraction(4080, 41), "higher", "2023-03-06 buy aaa"),
    }
    for day, (fast, slow, regime, message) in checks.items():
        r = rows[day]
        assert _close(r.sma_fast, fast) and _close(r.sma_slow, slow)
        assert (r.regime, r.message) == (regime, message)
    trades = sorted((d, r.action) for d, r in rows.items() if r.action != "hold")
    assert trades == [(D(2023, 2, 11), "buy"), (D(2023, 2, 21), "sell"), (D(2023, 3, 6), "buy")]


@pytest.mark.parametrize(
    "seed,live,actions",
    [
        (0, [1], ["buy"]),
        (0, [-1], ["hold"]),
        (1, [0, 1], ["hold", "hold"]),
        (1, [0, -1], ["hold", "sell"]),
        (-1, [None, 1, 1, -1], ["hold", "buy", "hold", "sell"]),
        (None, [0, 1, -1], ["hold", "hold", "sell"]),
    ],
)
def test_transition_rules(spark, seed, live, actions):
    rows = [("S", D(2023, 1, 1) + dt.timedelta(days=i), c) for i, c in enumerate([seed, *live])]
    df = spark.createDataFrame(rows, "symbol string, bar_date date, cmp int")
    out = indicators.first_row_seeded(df).orderBy("bar_date").collect()
    assert [r.action for r in out] == actions


def test_flat_price_never_trades(spark):
    bars = _bars(spark, [("S", D(2023, 1, 1) + dt.timedelta(days=i), 150.13) for i in range(100)])
    ind = indicators.indicators(bars)
    assert ind.where(F.col("cmp") != 0).count() == 0
    assert indicators.crossover_signals(ind).where(F.col("action") != "hold").count() == 0


def test_incomplete_basket_days_are_dropped(spark):
    live = _bars(
        spark,
        [
            ("A", D(2023, 3, 6), 10.0),
            ("B", D(2023, 3, 6), 20.0),
            ("A", D(2023, 3, 7), 11.0),
            ("A", D(2023, 3, 8), 12.0),
            ("B", D(2023, 3, 8), None),
            ("A", D(2023, 3, 9), 13.0),
            ("B", D(2023, 3, 9), 23.0),
            ("LONE", D(2023, 3, 7), 5.0),
        ],
    )
    members = align.basket_members(_instruments(spark, [("A", "AB"), ("B", "AB"), ("LONE", None)]))
    kept = sorted((r.symbol, r.bar_date.day) for r in align.complete_basket_days(live, members).collect())
    assert kept == [("A", 6), ("A", 9), ("B", 6), ("B", 9), ("LONE", 7)]


def test_payload_decoding_and_next_fetch_windows(spark):
    # Made-up feed payloads, some deliberately malformed.
    texts = [
        '{"symbol":"A","date":"2023-03-03","close":"150.13"}',
        '{"symbol":"A","date":"2023-03-02","close":"NaN"}',
        '{"symbol":"A","date":"2023-03-01","close":"n/a"}',
        '{"symbol":"A","date":"2023-02-30","close":"1"}',
        '{"date":"2023-03-01","close":"1"}',
        "not json",
        '{"symbol":" B ","date":"2023-03-01","close":12}',
        '{"symbol":"A","date":"03/01/2023","close":1}',
        '{"symbol":"A","date":"2023-03-01","close":true}',
        None,
    ]
    payloads = spark.createDataFrame(
        [(i, dt.datetime(2023, 3, 4), "feed-a", t) for i, t in enumerate(texts)],
        "payload_id bigint, received_at timestamp, source string, payload string",
    )
    got = {r.payload_id: r for r in feed.feed_ingest(payloads).collect()}
    assert (got[0].symbol, got[0].bar_date, got[0].close, got[0].reject_reason) == ("A", D(2023, 3, 3), 150.13, None)
    assert (got[1].close, got[1].reject_reason) == (None, None)
    reasons = [got[i].reject_reason for i in range(2, 10)]
    assert reasons == ["bad_price", "bad_time", "missing_symbol", "malformed", None, "bad_time", "bad_price", "malformed"]
    assert (got[6].symbol, got[6].close) == ("B", 12.0)
    accepted = feed.accepted_rows(feed.decode_payloads(payloads)).where(F.col("symbol") == "A")
    windows = align.next_fetch_windows(accepted, steps=2).orderBy("start_date").collect()
    assert [(w.start_date.day, w.end_date.day) for w in windows] == [(4, 5), (5, 6)]
    shifted = align.next_fetch_windows(accepted, steps=2, first_offset=2).orderBy("start_date").collect()
    assert [(w.start_date.day, w.end_date.day) for w in shifted] == [(5, 6), (6, 7)]
