"""Backtests, tuning and restatements: hand-computed cases, and live decisions against the waiting stream."""

from __future__ import annotations

import datetime as dt

import pytest

from tidemark.operators import align
from tidemark.plans import crossover as xo
from tidemark.plans import evaluation, jobs
from tidemark.sources import tables
from tidemark.streaming import jobs as streams

D = lambda n: dt.date(2024, 1, 1) + dt.timedelta(days=n)


def _decisions(spark, symbol, rows):
    return [(symbol, D(i), float(close), action) for i, (close, action) in enumerate(rows)]


def test_backtest_of_two_trades_and_a_close_of_zero(spark):
    """Made-up decisions: a sell with nothing held, a gain of half, then a purchase that falls to 0."""
    one = [(10, "sell"), (20, "buy"), (40, "hold"), (30, "sell"), (15, "hold"), (10, "buy"), (5, "hold"), (0, "hold"), (8, "sell")]
    rows = _decisions(spark, "A", one) + _decisions(spark, "B", [(0, "buy"), (4, "hold")])
    found = evaluation.crossover_backtest(spark.createDataFrame(rows, "symbol string, bar_date date, close double, action string"))
    got = [tuple(r)[2:] for r in found.orderBy("symbol", "bar_date").collect()]
    assert got == [
        (False, 1.0, 1.0, 1.0),
        (True, 1.0, 2.0, 1.0),
        (True, 2.0, 4.0, 1.0),
        (False, 1.5, 3.0, 0.75),
        (False, 1.5, 1.5, 0.75),
        (True, 1.5, 1.0, 0.75),
        (True, 0.75, 0.5, 0.375),
        (True, None, None, None),
        (False, None, None, None),
        (True, None, None, None),
        (True, None, None, None),
    ]


def test_tied_frame_pairs_go_to_the_shorter_frames(spark):
    """Made-up bars that rise every day from 2022: all pairs hold from the second averages on, so they gain the same."""
    bars = [("UP", dt.date(2022, 1, 1) + dt.timedelta(days=i), 100.0 + i) for i in range(800)]
    bars += [("GAP", dt.date(2022, 5, 1), 5.0), ("GAP", dt.date(2024, 5, 1), 5.0), ("UP", dt.date(2022, 1, 1) - dt.timedelta(days=1), 0.0)]
    found = evaluation.walk_forward_sweep(spark.createDataFrame(bars, "symbol string, bar_date date, close double"))
    got = {r.year: r for r in found.collect()}
    # The averages part on the sixth day at the soonest: only the shortest frame holds from there on.
    assert sorted(got) == [2023, 2024] and all(r.symbol == "UP" and (r.fast_rows, r.slow_rows) == (5, 41) for r in got.values())
    assert got[2023].past_gain == pytest.approx(464 / 105) and got[2023].gain == pytest.approx(829 / 464)


def _accepted(spark, rows):
    at = lambda minute: dt.datetime(2024, 2, 1) + dt.timedelta(minutes=minute)
    rows = [(n, at(minute), "feed-a", symbol, D(day), close) for n, (minute, symbol, day, close) in enumerate(rows)]
    return spark.createDataFrame(rows, "payload_id bigint, received_at timestamp, source string, symbol string, bar_date date, close double")


def test_prices_as_known_when_a_day_was_complete(spark):
    """Made-up deliveries: a correction in time, one too late, a withdrawn close, and a day overtaken by the next."""
    rows = [(1, "A", 1, 10.0), (2, "A", 1, 11.0), (3, "B", 1, 20.0), (4, "A", 1, 99.0)]
    rows += [(5, "A", 2, 12.0), (6, "A", 3, 13.0), (7, "B", 3, 23.0), (8, "B", 2, 22.0)]
    rows += [(9, "A", 4, 14.0), (10, "A", 4, None), (11, "B", 4, 24.0), (12, "A", 4, 15.0), (1, "C", 4, 5.0), (2, "C", 1, 4.0)]
    members = spark.createDataFrame([("A", "AB", 2), ("B", "AB", 2)], "symbol string, basket string, members bigint")
    found = evaluation.prices_as_known(_accepted(spark, rows), members)
    got = sorted((r.symbol, (r.bar_date - D(0)).days, r.close, r.given_at.minute) for r in found.collect())
    assert got == [("A", 1, 11.0, 3), ("A", 3, 13.0, 7), ("A", 4, 15.0, 12), ("B", 1, 20.0, 3), ("B", 3, 23.0, 7), ("B", 4, 24.0, 12), ("C", 4, 5.0, 1)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_live_decisions_equal_the_waiting_stream(spark, data_dir, folder):
    tables_dir = f"{data_dir}/{folder}"
    batch, stream = jobs.live_decisions(spark, tables_dir), streams.stream_basket_crossover(spark, tables_dir)
    rows = sorted(map(str, batch.collect()))
    assert len(rows) > 1000 and rows == sorted(map(str, stream.collect()))


def test_restatements(spark):
    side = lambda rows: spark.createDataFrame([("A", D(d), 1.0 * d, a) for d, a in rows], "symbol string, bar_date date, close double, action string")
    found = evaluation.signal_restatements(
        side([(1, "buy"), (2, "sell"), (3, "hold"), (4, "buy"), (5, "hold"), (6, "hold")]),
        side([(1, "buy"), (2, "buy"), (3, "hold"), (5, "sell"), (7, "sell"), (8, "hold")]),
    )
    got = sorted(((r.bar_date - D(0)).days, r.live_action, r.final_action, r.final_close) for r in found.collect())
    assert got == [(2, "sell", "buy", 2.0), (4, "buy", None, None), (5, "hold", "sell", 5.0), (7, None, "sell", 7.0)]
    assert found.columns == ["symbol", "bar_date", "live_close", "live_action", "final_close", "final_action"]


def test_a_symbol_list_reaches_the_scan_with_its_baskets(spark, data_dir):
    rows = [("A", "AB"), ("B", "AB"), ("C", None), ("D", "X")]
    instruments = spark.createDataFrame(rows, "symbol string, basket string")
    assert align.symbols_with_baskets(instruments, ("A", "A", "C", "?")) == ["?", "A", "AB", "B", "C"]
    one = jobs.crossover_for_symbols(spark, f"{data_dir}/sf0.001", ("QZV", "none", "QZV"))
    plan = one._jdf.queryExecution().toString()
    assert "In(symbol, [" in plan
    whole = jobs.crossover_decisions(spark, f"{data_dir}/sf0.001").where("symbol = 'QZV'")
    assert one.count() == whole.count() > 0 and one.exceptAll(whole).count() == 0


def test_fills_come_from_the_first_quote_after_the_recommendation(spark):
    """Made-up quotes around a recommendation given at noon, and one without quotes in time."""
    at = lambda hours, seconds=0: dt.datetime(2024, 1, 5, 12) + dt.timedelta(hours=hours, seconds=seconds)
    trades = [("A", D(3), "buy", 10.0, at(0)), ("A", D(9), "sell", 10.0, at(200)), ("B", D(3), "buy", 0.0, at(0))]
    quotes = [("A", at(0), 1, 1.0), ("A", at(70), 5, None), ("A", at(71), 7, 12.0), ("A", at(71), 6, 11.0), ("A", at(272, 1), 8, 9.0)]
    quotes += [("B", at(72), 1, 5.0), ("a", at(1), 1, 3.0)]
    found = evaluation.signal_fills(
        spark.createDataFrame(trades, "symbol string, bar_date date, action string, close double, given_at timestamp"),
        spark.createDataFrame(quotes, "symbol string, ts timestamp, seq bigint, price double"),
    )
    got = sorted((r.symbol, r.bar_date, r.fill_ts, r.fill_price, r.ratio) for r in found.collect())
    assert got == [("A", D(3), at(71), 11.0, 1.1), ("A", D(9), None, None, None), ("B", D(3), at(72), 5.0, None)]


def test_day_trading_sells_at_the_end_of_the_day(spark):
    """Made-up decisions: a sell with nothing held, a round trip, and a purchase left open; then days without trades and with a 0."""
    one = [(10, "sell"), (20, "buy"), (30, "sell"), (25, "buy"), (50, "hold")]
    rows = [("A", dt.datetime(2024, 1, 1, 9), n, float(p), a) for n, (p, a) in enumerate(one)]
    rows += [("A", dt.datetime(2024, 1, 2, 9), 9, 5.0, "hold"), ("B", dt.datetime(2024, 1, 1, 9), 1, 4.0, "buy"), ("B", dt.datetime(2024, 1, 1, 9), 2, 0.0, "sell")]
    found = evaluation.day_trading_backtest(spark.createDataFrame(rows, "symbol string, ts timestamp, seq bigint, price double, action string"))
    got = {(r.symbol, r.bar_date.day): (r.buys, r.equity and round(r.equity, 9), r.hold_equity) for r in found.collect()}
    assert got == {("A", 1): (2, 3.0, 5.0), ("A", 2): (0, 1.0, 1.0), ("B", 1): (1, None, None)}
