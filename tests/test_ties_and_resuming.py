"""Ties between equal times, JSON validity, and jobs called again on one folder. All rows are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidemark.operators import series
from tidemark.sources import feed, store
from tidemark.streaming import jobs as streams

AT = dt.datetime(2024, 1, 3, 9)
GOOD = '{"symbol": "A", "date": "2024-01-02", "close": 1.5}'


def test_revisions_fetched_at_one_time_take_the_greater_close(spark):
    day = dt.date(2024, 1, 2)
    rows = [("A", day, None, AT), ("A", day, 2.0, AT), ("A", day, 1.0, AT), ("A", day, 9.0, AT + dt.timedelta(days=1))]
    raw = spark.createDataFrame(rows, "symbol string, bar_date date, close double, fetched_at timestamp")
    (got,) = series.bar_revisions(raw).collect()
    assert (got.versions, got.first_close, got.last_close, got.first_fetched) == (4, 2.0, 9.0, AT)


def test_corrections_received_at_one_time_take_the_greater_id(spark):
    day = dt.date(2024, 1, 2)
    rows = [(1, AT, "A", day, 5.0), (2, AT, "A", day, 6.0), (3, AT + dt.timedelta(hours=1), "A", day, 7.0)]
    accepted = spark.createDataFrame(rows, "payload_id bigint, received_at timestamp, symbol string, bar_date date, close double")
    (got,) = feed.feed_corrections(accepted).collect()
    assert (got.versions, got.first_close, got.last_close) == (3, 6.0, 7.0)


def test_only_one_whole_json_object_is_accepted(spark):
    good = [GOOD, GOOD + "\n", "\t" + GOOD + "\t"]
    bad = [GOOD + GOOD, GOOD + " junk}", GOOD + "}", GOOD + "]", f"{GOOD},{GOOD}", GOOD + ',"x":1', f"[{GOOD}]", "null", "", GOOD[:-1], None]
    rows = [(i, AT, "feed", p) for i, p in enumerate(good + bad)]
    payloads = spark.createDataFrame(rows, "payload_id bigint, received_at timestamp, source string, payload string")
    got = {r.payload_id: r.reject_reason for r in feed.feed_ingest(payloads).collect()}
    assert got == {i: None if i < len(good) else "malformed" for i in range(len(rows))}


def test_streams_called_again_keep_their_rows(spark, data_dir, scratch):
    for job in (streams.stream_daily_close, streams.stream_crossover):
        run = f"{scratch}/{job.__name__}"
        first = job(spark, f"{data_dir}/sf0.001", run_dir=run).orderBy("symbol", "bar_date").collect()
        assert first and job(spark, f"{data_dir}/sf0.001", run_dir=run).orderBy("symbol", "bar_date").collect() == first


def test_a_half_stored_batch_keeps_its_larger_partial(spark):
    day, last = dt.date(2024, 1, 2), lambda price: (AT, 1, price)
    rows = [("A", day, last(3.0), 5, 0), ("A", day, last(2.0), 2, 0), ("A", day, last(1.0), 4, 1)]
    updates = spark.createDataFrame(rows, "symbol string, bar_date date, last struct<ts:timestamp,seq:bigint,price:double>, ticks bigint, batch_id bigint")
    (got,) = streams.daily_closes(updates).collect()
    assert (got.close, got.ticks) == (3.0, 9)


def test_a_table_is_stored_once(spark, scratch):
    first = store.store_once(spark, spark.range(3).withColumn("x", F.rand()), f"{scratch}/t").orderBy("id").collect()
    assert store.store_once(spark, spark.range(3).withColumn("x", F.rand()), f"{scratch}/t").orderBy("id").collect() == first


def test_stored_feed_keeps_every_payload_once(spark, tmp_path):
    """Made-up payloads: one accepted, one rejected, and an empty feed."""
    text = '{"symbol": "A", "date": "2024-01-02", "close": 1.5}'
    rows = [(1, None, "x", text), (2, None, "x", "no JSON")]
    payloads = spark.createDataFrame(rows, "payload_id bigint, received_at timestamp, source string, payload string")
    stored = feed.store_decoded(spark, feed.decode_payloads(payloads), f"{tmp_path}/feed")
    found = {(r.payload_id, r.symbol, r.reject_reason, r.payload, r.accepted) for r in stored.collect()}
    assert found == {(1, "A", None, None, True), (2, None, "malformed", "no JSON", False)}
    assert feed.store_decoded(spark, feed.decode_payloads(payloads.limit(0)), f"{tmp_path}/none").count() == 0
