"""Streams give the batch result whatever the micro-batch split, and resume after a stop.

Payloads and ticks are made up for the tests and landed as several Parquet
files; each run drains what has landed, and a second run on the same
checkpoint picks up only the new files.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import random

import pytest
from tidemark.sources import tables
from tidemark.streaming import jobs as streams

D = dt.date


def _land(spark, folder, name, rows, schema):
    """Write one landed file; files are read oldest first, so land them in order."""
    path = os.path.join(folder, f"{name}.parquet")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path + ".dir")
    part = [f for f in os.listdir(path + ".dir") if f.endswith(".parquet")][0]
    os.rename(os.path.join(path + ".dir", part), path)


def _payload(pid, symbol, day, close, received):
    text = json.dumps({"symbol": symbol, "date": day.isoformat(), "close": close})
    return (pid, received, "feed-a", text)


def _history(spark):
    rows = [("AAA", D(2023, 1, 1) + dt.timedelta(days=i), 100.0) for i in range(41)]
    return spark.createDataFrame(rows, "symbol string, bar_date date, close double")


def _live_days():
    prices = [110.0] * 5 + [90.0] * 15 + [120.0] * 15
    return [(D(2023, 2, 11) + dt.timedelta(days=i), p) for i, p in enumerate(prices)]


TICK_SCHEMA = tables.QUOTE_TICKS


def _tick(symbol, seq, minute, price, received_minute, venue="VNA"):
    ts = dt.datetime(2025, 6, 2, 14, 30) + dt.timedelta(minutes=minute)
    rcv = dt.datetime(2025, 6, 2, 14, 30) + dt.timedelta(minutes=received_minute)
    return (symbol, ts, seq, price, 100, venue, rcv)


def test_tick_dedup_stream_keeps_first_copy_across_batches_and_restart(spark, scratch):
    landing = os.path.join(scratch, "ticks")
    os.makedirs(landing)
    _land(spark, landing, "t1", [_tick("QZV", s, s, 10.0 + s, s) for s in range(1, 6)], TICK_SCHEMA)
    path, ck = os.path.join(scratch, "unique"), os.path.join(scratch, "ck")
    streams.init_table(spark, streams.UNIQUE_TICK_SCHEMA, path, streams.KEY_PARTITIONS)

    def run():
        source = streams.read_landed(spark, landing, TICK_SCHEMA, max_files_per_trigger=1)
        streams.drain_with(source, streams.unique_tick_writer(spark, path), ck)

    run()
    # A redelivered copy of seq 3 with another venue, a new tick, and a day-late copy of seq 1.
    _land(spark, landing, "t2", [_tick("QZV", 3, 3, 13.0, 50, "VNB"), _tick("QZV", 6, 6, 16.0, 6)], TICK_SCHEMA)
    _land(spark, landing, "t3", [_tick("QZV", 1, 1, 11.0, 60 * 24, "VNC")], TICK_SCHEMA)
    run()
    rows = spark.read.schema(streams.UNIQUE_TICK_SCHEMA).parquet(path).collect()
    assert sorted((r.seq, r.venue) for r in rows) == [(s, "VNA") for s in range(1, 7)]


def _one_by_one(ticks):
    """The same rules applied to one tick after the other: (symbol, seq, cmp, action) of those taken, and the late ones."""
    held, regime, out, late = {}, {}, [], []
    for symbol, ts, seq, price, _, _, received in sorted(ticks, key=lambda t: (t[6], t[1], t[2])):
        own = held.setdefault(symbol, [])
        if own and (ts, seq) <= own[-1][:2]:
            late.append((symbol, seq))
            continue
        own.append((ts, seq, round(price * 100)))
        fast, slow = [p for *_, p in own[-11:]], [p for *_, p in own[-41:]]
        sign = sum(fast) * len(slow) - sum(slow) * len(fast)
        cmp = (sign > 0) - (sign < 0)
        if len(own) == 1:
            regime[symbol] = 1 if cmp == 1 else -1
            continue
        before = regime[symbol]
        regime[symbol] = cmp or before
        out.append((symbol, seq, cmp, "hold" if before == regime[symbol] else "buy" if cmp == 1 else "sell"))
    return sorted(out), sorted(late)


def _tables(spark, folder, files):
    """Made-up payloads and ticks of one symbol; each table is one file, or a folder of several."""
    os.makedirs(folder)
    payloads = [_payload(i, "AAA", D(2024, 1, 2 + i), 10.0 + i, dt.datetime(2024, 2, 1, i)) for i in range(3)]
    own = {
        "instruments": ([("AAA", None, None, "VNA", "USD", D(2000, 1, 1), 2)], tables.INSTRUMENTS),
        "daily_bars": ([("AAA", D(2023, 12, 1), 9.0, 1, dt.datetime(2023, 12, 2))], tables.DAILY_BARS),
        "feed_payloads": (payloads, tables.FEED_PAYLOADS),
        "quote_ticks": ([_tick("AAA", i, i, 10.0 + i, i) for i in range(3)], TICK_SCHEMA),
    }
    for name, (rows, schema) in own.items():
        if files == 1:
            _land(spark, folder, name, rows, schema)
        else:
            spark.createDataFrame(rows, schema).repartition(files).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("files", [1, 3])
def test_feed_table_may_be_a_folder_of_files(spark, scratch, files):
    got = streams.feed_stream_ingest(spark, _tables(spark, scratch + "/tables", files)).collect()
    assert sorted((r.payload_id, r.close) for r in got) == [(0, 10.0), (1, 11.0), (2, 12.0)]


def test_baskets_are_decided_from_folders_of_files(spark, scratch):
    got = streams.stream_basket_crossover(spark, _tables(spark, scratch + "/tables", 3)).collect()
    assert sorted((r.bar_date, r.close) for r in got) == [(D(2024, 1, 2 + i), 10.0 + i) for i in range(3)]


def test_daily_closes_come_from_folders_of_files(spark, scratch):
    folder = _tables(spark, scratch + "/tables", 3)
    assert [(r.close, r.ticks) for r in streams.stream_daily_close(spark, folder).collect()] == [(12.0, 3)]
    assert streams.stream_intraday_crossover(spark, folder).count() == 2


def _nothing_landed(spark, folder, name):
    """The made-up tables, but for one that is a folder without files."""
    _tables(spark, folder + "/full", 3)
    os.makedirs(f"{folder}/empty/{name}.parquet")
    for other in ("instruments", "daily_bars"):
        os.symlink(f"{folder}/full/{other}.parquet", f"{folder}/empty/{other}.parquet")
    return folder + "/empty"


@pytest.mark.parametrize("job", [streams.feed_stream_ingest, streams.stream_basket_crossover])
def test_no_payload_has_landed_yet(spark, scratch, job):
    assert job(spark, _nothing_landed(spark, scratch, "feed_payloads")).collect() == []


def test_daily_closes_before_the_first_tick(spark, scratch):
    folder, run = _nothing_landed(spark, scratch, "quote_ticks"), scratch + "/run"
    assert streams.stream_daily_close(spark, folder, run).collect() == []
    spark.createDataFrame([_tick("AAA", i, i, 10.0 + i, i) for i in range(3)], TICK_SCHEMA).write.mode("append").parquet(folder + "/quote_ticks.parquet")
    assert [(r.close, r.ticks) for r in streams.stream_daily_close(spark, folder, run).collect()] == [(12.0, 3)]
