"""Intraday quote ticks: deduplication, clean ticks, derived bars and delay statistics.

Ticks are the one input whose per-symbol volume grows with the data (one
symbol can hold a large share of all rows). Every operator here is a grouped
aggregate over ``(symbol, day)`` or finer, or ``(symbol, seq)``, so a hot
symbol spreads over many groups and partial aggregation shrinks it before
the shuffle; the ordered crossover uses the block-partitioned windows of
:mod:`tidemark.operators.ordered`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import utc_date, utc_interval_start

# Rank accuracy of the approximate quantiles: error at most 1/ACCURACY of the
# group's row count, well inside a 1% rank tolerance.
QUANTILE_ACCURACY = 10_000


def _first_copy_key() -> F.Column:
    """Order that puts the copy to keep last: earliest received_at, then greatest (ts, price, size, venue)."""
    return F.struct(
        (-F.unix_micros("received_at")).alias("r"),
        F.col("ts").alias("ts"),
        F.col("price").alias("price"),
        F.col("size").alias("size"),
        F.col("venue").alias("venue"),
        F.col("received_at").alias("received_at"),
    )


def tick_dedup(ticks: DataFrame) -> DataFrame:
    """One row per (symbol, seq): the first received copy and the number of copies."""
    return (
        ticks.groupBy("symbol", "seq")
        .agg(F.max(_first_copy_key()).alias("k"), F.count(F.lit(1)).alias("copies"))
        .select(
            "symbol",
            "seq",
            F.col("k.ts").alias("ts"),
            F.col("k.price").alias("price"),
            F.col("k.size").alias("size"),
            F.col("k.venue").alias("venue"),
            F.col("k.received_at").alias("received_at"),
            "copies",
        )
    )


def clean_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks with a price, one per (symbol, seq): ``symbol, seq, ts, price``.

    The copy kept is that of :func:`tick_dedup`. Copies that agree in all that
    is compared here give the same row, so the other columns stay behind.
    """
    first = F.max(F.struct((-F.unix_micros("received_at")).alias("r"), "ts", "price")).alias("k")
    return ticks.where(F.col("price").isNotNull()).groupBy("symbol", "seq").agg(first).select("symbol", "seq", "k.ts", "k.price")


def tick_close_bars(clean: DataFrame) -> DataFrame:
    """One daily bar per symbol and UTC day: the price of the greatest (ts, seq) and the tick count."""
    return (
        clean.groupBy("symbol", utc_date("ts").alias("bar_date"))
        .agg(F.max(F.struct("ts", "seq", "price")).alias("k"), F.count(F.lit(1)).alias("ticks"))
        .select("symbol", "bar_date", F.col("k.price").alias("close"), "ticks")
    )


def tick_interval_bars(clean: DataFrame, minutes: int = 5) -> DataFrame:
    """Closing bars of fixed ``minutes`` intervals aligned to 00:00 UTC."""
    return (
        clean.groupBy("symbol", utc_interval_start("ts", minutes).alias("interval_start"))
        .agg(F.max(F.struct("ts", "seq", "price")).alias("k"), F.count(F.lit(1)).alias("ticks"))
        .select("symbol", "interval_start", F.col("k.price").alias("close"), "ticks")
    )


def delay_micros() -> F.Column:
    return F.unix_micros("received_at") - F.unix_micros("ts")


def late_ticks(unique: DataFrame, late_after_s: int = 300) -> DataFrame:
    """Per symbol and UTC day: ticks, those delayed over ``late_after_s`` and the maximum delay."""
    d = delay_micros()
    return unique.groupBy("symbol", utc_date("ts").alias("tick_day")).agg(
        F.count(F.lit(1)).alias("ticks"),
        F.count(F.when(d > late_after_s * 1_000_000, 1)).alias("late"),
        F.max(d).alias("max_delay_us"),
    )


def latency_quantiles(unique: DataFrame) -> DataFrame:
    """Approximate p50/p90/p99 delivery delay per venue and UTC day, with exact counts."""
    q = F.percentile_approx(delay_micros(), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        unique.groupBy("venue", utc_date("ts").alias("tick_day"))
        .agg(F.count(F.lit(1)).alias("ticks"), q.alias("q"))
        .select(
            "venue",
            "tick_day",
            "ticks",
            F.col("q")[0].alias("p50_us"),
            F.col("q")[1].alias("p90_us"),
            F.col("q")[2].alias("p99_us"),
        )
    )


def symbols_per_day(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct symbols per UTC day (HyperLogLog++, relative error ``rsd``)."""
    return clean.groupBy(utc_date("ts").alias("tick_day")).agg(
        F.approx_count_distinct("symbol", rsd).alias("symbols")
    )


def price_median(clean: DataFrame) -> DataFrame:
    """Approximate median price per symbol and UTC day, with exact tick counts."""
    return clean.groupBy("symbol", utc_date("ts").alias("tick_day")).agg(
        F.count(F.lit(1)).alias("ticks"),
        F.percentile_approx("price", 0.5, QUANTILE_ACCURACY).alias("median_price"),
    )
