"""Which payload texts are one JSON object, and what is read from them. All payloads are made up, some of them damaged on purpose."""

from __future__ import annotations

import datetime as dt

import pytest

from tidemark.sources import feed

GOOD = '{"symbol": "A", "date": "2024-01-02", "close": 5.5}'
CASES = [
    (GOOD, None, 5.5),
    (f"  {GOOD}\n", None, 5.5),
    ('{"symbol": "B", "symbol": "A", "date": "2024-01-02", "close": 1, "close": "5.50"}', None, 5.5),
    ('{"symbol": "A", "date": "2024-01-02", "note": {"x": 1, "x": 2}, "note": "again"}', None, None),
    ('{"symbol": "A", "date": "2024-01-02", "close": null}', None, None),
    ('{"symbol": "A", "date": "2024-01-02", "close": true}', "bad_price", None),
    ('{"symbol": "A", "date": "2024-01-02", "close": "n/a"}', "bad_price", None),
    ('{"symbol": "A", "date": "2024-01-32", "close": 1}', "bad_time", None),
    ('{"symbol": 7, "date": "2024-01-02", "close": 1}', "missing_symbol", None),
    ("{}", "missing_symbol", None),
    (None, "malformed", None),
    ("", "malformed", None),
    ("null", "malformed", None),
    ("12", "malformed", None),
    (f"[{GOOD}]", "malformed", None),
    (f"{GOOD} x", "malformed", None),
    (f"{GOOD}{GOOD}", "malformed", None),
    (f"{GOOD},{GOOD}", "malformed", None),
    (f'{GOOD},{{"mark":"1"}}]', "malformed", None),
    (GOOD[:-1], "malformed", None),
    (GOOD.replace('"', "'"), "malformed", None),
    ('{"symbol": "A", "date": "2024-01-02", "close": NaN}', "malformed", None),
    ("<html></html>", "malformed", None),
]


@pytest.mark.parametrize("repeats", ["true", "false"])
def test_payloads_are_read_alike_in_any_session(spark, repeats):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", repeats)
    rows = [(n, dt.datetime(2024, 1, 3), "feed-a", text) for n, (text, _, _) in enumerate(CASES)]
    decoded = feed.decode_payloads(spark.createDataFrame(rows, "payload_id bigint, received_at timestamp, source string, payload string"))
    got = [(r.payload, r.reject_reason, r.close) for r in decoded.orderBy("payload_id").collect()]
    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
    assert got == CASES
    plan = decoded._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1 and "parse_json" not in plan
