"""The block-partitioned tick crossover equals the same rules over whole-symbol windows.

Tiny block sizes force many blocks and halo copies per symbol; a hot symbol
holds most rows. Ticks are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tidemark.operators import indicators, ordered
from tidemark.plans import crossover as xo


def _ticks(spark):
    rng = random.Random(7)
    rows = []
    base = dt.datetime(2025, 6, 2, 14, 30)
    for symbol, n in (("HOT", 700), ("MID", 90), ("ONE", 1), ("TWO", 2)):
        t = base
        for seq in range(1, n + 1):
            t += dt.timedelta(seconds=rng.choice([0, 0, 1, 7, 3600]))
            price = None if rng.random() < 0.05 else round(rng.uniform(9.5, 10.5), 2)
            rows.append((symbol, seq, t, price))
    rng.shuffle(rows)
    return spark.createDataFrame(rows, "symbol string, seq bigint, ts timestamp, price double")


def _whole_symbol(clean):
    with_ma = indicators.with_averages(clean, keys=("symbol",), order=("ts", "seq"), price="price")
    return indicators.first_row_seeded(with_ma, keys=("symbol",), order=("ts", "seq"))


@pytest.mark.parametrize("block_rows", [41, 57, 1000])
def test_blocks_match_whole_symbol_windows(spark, block_rows):
    clean = _ticks(spark)
    got = xo.intraday_crossover(clean, block_rows=block_rows)
    want = _whole_symbol(clean).select(*xo.INTRADAY_COLUMNS)
    assert got.count() == want.count() == 700 + 90 + 2 - 3
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_positions_are_dense_per_symbol(spark):
    clean = _ticks(spark)
    pos = ordered.add_position(clean, ["symbol"], ["ts", "seq"])
    summary = {r.symbol: (r.lo, r.hi, r.n) for r in pos.groupBy("symbol").agg(
        F.min(ordered.POS).alias("lo"), F.max(ordered.POS).alias("hi"), F.count("*").alias("n")).collect()}
    assert all(lo == 0 and hi == n - 1 for lo, hi, n in summary.values())


def test_one_dense_hour_spreads_over_ranges(spark):
    """Made-up ticks: one symbol has all but ten rows within one second."""
    ticks = spark.range(20_000).select(
        F.when(F.col("id") < 10, "FEW").otherwise("HOT").alias("symbol"), (F.col("id") * 7919 % 20_011).alias("seq")
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    kept = []
    stage = lambda df, _name: kept.append(df.withColumn("part", F.spark_partition_id()).checkpoint()) or kept[0].drop("part")
    pos = ordered.add_position(ticks, ["symbol"], ["seq"], stage)
    rows = pos.where("symbol = 'HOT'").orderBy("seq").select(ordered.POS).collect()
    assert [r[0] for r in rows] == list(range(19_990))
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert kept[0].where("symbol = 'HOT'").groupBy("part").count().where("count < 5000").count() >= 4


def test_block_size_must_exceed_halo(spark):
    clean = _ticks(spark)
    with pytest.raises(ValueError):
        xo.intraday_crossover(clean, block_rows=40)


@pytest.mark.parametrize("block_rows", [101, 150, 1000])
def test_window_sweep_matches_one_pair_at_a_time(spark, block_rows):
    clean = _ticks(spark)
    got = {
        (r.symbol, r.fast_rows, r.slow_rows): (r.buys, r.sells)
        for r in xo.intraday_window_sweep(clean, (5, 11), (41, 101), block_rows=block_rows).collect()
    }
    want = {}
    for fast in (5, 11):
        for slow in (41, 101):
            with_ma = indicators.with_averages(clean, fast, slow, keys=("symbol",), order=("ts", "seq"), price="price")
            decided = indicators.first_row_seeded(with_ma, keys=("symbol",), order=("ts", "seq"))
            for r in decided.groupBy("symbol").agg(
                F.count(F.when(F.col("action") == "buy", 1)).alias("b"),
                F.count(F.when(F.col("action") == "sell", 1)).alias("s"),
            ).collect():
                want[(r.symbol, fast, slow)] = (r.b, r.s)
    # A symbol with one tick has only its seed and no decision rows.
    for fast in (5, 11):
        for slow in (41, 101):
            want.setdefault(("ONE", fast, slow), (0, 0))
    assert got == want
    assert sum(b + s for b, s in got.values()) > 0


def test_high_prices_do_not_overflow_the_totals(spark):
    """Made-up ticks: 200,000 of one symbol, at 130 million and one more by turns."""
    ticks = spark.range(200_000).select(
        F.lit("YEN").alias("symbol"),
        F.col("id").alias(ordered.POS),
        (F.lit(130_000_000_000_000) + F.col("id") % 2 * 1_000_000).alias("units"),
    )
    last = ordered.add_block_sums(ticks, ["symbol"], F.col("units"), (11, 41)).where(F.col(ordered.POS) == 199_999).first()
    assert (last["_n11"], last["_n41"]) == (11, 41)
    assert last["_s11"] == 11 * 130_000_000_000_000 + 6 * 1_000_000
    assert last["_s41"] == 41 * 130_000_000_000_000 + 21 * 1_000_000


@pytest.mark.parametrize(
    "job, stored",
    [(xo.intraday_crossover, ["sorted", "carried"]), (xo.intraday_current_regimes, ["sorted"]), (xo.intraday_window_sweep, ["sorted"])],
)
def test_ticks_are_stored_no_more_than_needed(spark, job, stored):
    names = []
    stage = lambda df, name: names.append(name) or df.checkpoint()
    assert job(_ticks(spark), block_rows=150, stage=stage).count() > 0
    assert names == stored


def test_last_rows_equal_those_of_all_decisions(spark):
    rng = random.Random(5)
    # Made-up prices: long flat ends leave the last rows' regimes to earlier blocks.
    moves = {"AAA": 130, "BBB": 300, "CCC": 1, "DDD": 45, "EEE": 0}
    rows = [(s, i, dt.datetime(2024, 1, 1) + dt.timedelta(seconds=i), rng.choice([9.5, 10.0, 11.25]) if i < n else 10.0) for s, n in moves.items() for i in range(n + (s not in ("CCC", "DDD")) * 170 + 1)]
    ticks = spark.createDataFrame(rows, "symbol string, seq bigint, ts timestamp, price double")
    found = {r.symbol: tuple(r) for r in xo.intraday_current_regimes(ticks, block_rows=50).collect()}
    every = xo.intraday_decisions(ticks, block_rows=50).select(*xo.INTRADAY_COLUMNS).orderBy("symbol", "seq").collect()
    assert found == {r.symbol: tuple(r) for r in every} and {r[7] for r in found.values()} == {"higher", "lower"}
