"""What the job's recommendations are worth: their earnings, how well tuning holds up, and what late prices change."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import MICROS_PER_DAY, utc_date
from tidemark.operators import indicators
from tidemark.plans import crossover as xo

#: Gains that differ by less than this share tie.
TIE = 1e-9


def _so_far(last: int = 0) -> Window:
    return indicators.series_window().rowsBetween(Window.unboundedPreceding, last)


def crossover_backtest(decisions: DataFrame) -> DataFrame:
    """The value of each symbol day by day if every recommendation is followed, starting with 1 in cash.

    A buy puts everything into the symbol at the row's close, and a sell turns
    it back into cash; a sell with nothing held does nothing. ``decisions``
    must alternate buys and sells, as the job's do. ``hold_equity`` is the value of
    simply holding the symbol, and ``of_peak`` compares the value with its
    greatest so far. From a close of 0 or less (or none) onward all three are
    NULL, since no return can be taken on it.

    A series has at most one row per day, so a window per symbol is small.
    """
    close, action = F.col("close"), F.col("action")
    trade = F.when(action.isin("buy", "sell"), action == "buy")
    cost = F.when(action == "buy", close)
    steps = decisions.select(
        "symbol",
        "bar_date",
        "close",
        "action",
        F.coalesce(F.last(trade, ignorenulls=True).over(_so_far()), F.lit(False)).alias("held"),
        F.last(cost, ignorenulls=True).over(_so_far()).alias("_cost"),
        F.last(cost, ignorenulls=True).over(_so_far(-1)).alias("_paid"),
        F.first("close").over(_so_far()).alias("_first"),
        F.min(F.coalesce(close > 0, F.lit(False))).over(_so_far()).alias("_priced"),
    )
    sold = (action == "sell") & F.col("_paid").isNotNull() & F.col("_priced")
    banked = F.product(F.when(sold, close / F.col("_paid")).otherwise(1.0)).over(_so_far())
    equity = F.when(F.col("_priced"), banked * F.when(F.col("held"), close / F.col("_cost")).otherwise(1.0))
    valued = steps.withColumn("equity", equity)
    return valued.select(
        "symbol",
        "bar_date",
        "held",
        "equity",
        F.when(F.col("_priced"), close / F.col("_first")).alias("hold_equity"),
        F.when(F.col("_priced"), F.col("equity") / F.max("equity").over(_so_far())).alias("of_peak"),
    )


def walk_forward_sweep(
    bars: DataFrame, fast_choices: tuple[int, ...] = xo.FAST_CHOICES, slow_choices: tuple[int, ...] = xo.SLOW_CHOICES
) -> DataFrame:
    """Per symbol and year, the frame pair that gained most the year before, and what it gains in the year itself.

    A pair's gain in a year multiplies the returns of the days that begin with
    the symbol held, which is when the regime is higher. Bars without a
    positive close are left out. Of pairs whose gains tie, the one with the
    shorter fast frame counts, then the one with the shorter slow frame. A year
    needs rows in it and in the year before.
    """
    priced = bars.where(F.col("close") > 0)
    held = xo.pair_regimes(priced, fast_choices, slow_choices)
    returned = F.when(F.col("_before") == 1, F.col("close") / F.col("_previous")).otherwise(1.0)
    pair = ("symbol", "fast_rows", "slow_rows")
    gains = held.groupBy(*pair, F.year("bar_date").alias("year")).agg(F.product(returned).alias("gain"))
    past = gains.select(*pair, (F.col("year") + 1).alias("year"), F.col("gain").alias("past_gain"))
    both = gains.join(past, [*pair, "year"])
    # Nine rows per symbol and year.
    best = F.max("past_gain").over(Window.partitionBy("symbol", "year"))
    tied = both.withColumn("_best", best).where(F.col("past_gain") >= F.col("_best") * (1 - TIE))
    first = F.min(F.struct("fast_rows", "slow_rows", "past_gain", "gain")).alias("p")
    return tied.groupBy("symbol", "year").agg(first).select("symbol", "year", "p.*")


def prices_as_known(accepted: DataFrame, members: DataFrame) -> DataFrame:
    """The closes on which each basket day was decided live: ``symbol, bar_date, close, given_at``.

    A day is complete as soon as the latest closes received for all members
    are there. It is decided then, with those closes, unless a later day of the
    basket was decided before. What arrives afterwards changes nothing.
    """
    listed = members.select("symbol", F.col("basket").alias("_b"), F.col("members").alias("_m"))
    rows = accepted.join(listed, "symbol", "left").select(
        F.coalesce("_b", "symbol").alias("basket"),
        F.coalesce("_m", F.lit(1)).alias("members"),
        "symbol",
        "bar_date",
        "close",
        F.struct("received_at", "payload_id").alias("arrival"),
    )
    # A member counts from the delivery that brings its close to the one that takes it back.
    there = F.col("close").isNotNull().cast("int")
    own = Window.partitionBy("basket", "bar_date", "symbol").orderBy("arrival")
    day = Window.partitionBy("basket", "bar_date").orderBy("arrival")
    counted = rows.withColumn("_change", there - F.coalesce(F.lag(there).over(own), F.lit(0)))
    counted = counted.withColumn("_have", F.sum("_change").over(day))
    complete = F.min(F.when(F.col("_have") >= F.col("members"), F.col("arrival"))).over(Window.partitionBy("basket", "bar_date"))
    in_time = counted.withColumn("_at", complete).where(F.col("arrival") <= F.col("_at"))
    known = in_time.groupBy("basket", "bar_date", "_at", "symbol").agg(F.max_by("close", "arrival").alias("close"))
    # All members' rows of a day tie here, so each sees the latest day decided up to then.
    latest = F.max("bar_date").over(Window.partitionBy("basket").orderBy("_at"))
    decided = known.withColumn("_latest", latest).where(F.col("bar_date") == F.col("_latest"))
    return decided.select("symbol", "bar_date", "close", F.col("_at.received_at").alias("given_at"))


def signal_fills(trades: DataFrame, quotes: DataFrame, days: int = 3) -> DataFrame:
    """The first price after each recommendation at which a trader could have acted on it.

    ``trades`` has ``symbol, bar_date, action, close`` and ``given_at``;
    ``quotes`` are unique ticks. The fill is the first priced quote, by time and
    number, after ``given_at`` and at most ``days`` times 24 hours later, or
    NULL. ``ratio`` compares it with the close that the recommendation was
    based on. Trades meet quotes by symbol and calendar day, so a busy symbol
    is spread over its days and only quotes near a trade are compared.
    """
    span = F.sequence(F.lit(0), F.lit(days))
    near = trades.select("symbol", "bar_date", "given_at", F.explode(span).alias("_n")).withColumn(
        "_day", F.date_add(utc_date("given_at"), F.col("_n"))
    )
    priced = quotes.where(F.col("price").isNotNull()).select("symbol", "ts", "seq", "price", utc_date("ts").alias("_day"))
    wait = F.unix_micros("ts") - F.unix_micros("given_at")
    reached = near.join(priced, ["symbol", "_day"]).where((wait > 0) & (wait <= days * MICROS_PER_DAY))
    first = reached.groupBy("symbol", "bar_date").agg(F.min(F.struct("ts", "seq", "price")).alias("fill"))
    return trades.join(first, ["symbol", "bar_date"], "left").select(
        "symbol",
        "bar_date",
        "action",
        "close",
        "given_at",
        F.col("fill.ts").alias("fill_ts"),
        F.col("fill.price").alias("fill_price"),
        F.when(F.col("close") != 0, F.col("fill.price") / F.col("close")).alias("ratio"),
    )


def day_trading_backtest(decisions: DataFrame) -> DataFrame:
    """What each day's intraday recommendations earn per symbol if nothing is held overnight.

    Each day starts with 1 in cash, as in :func:`crossover_backtest`, and what is
    held at the end is sold at the day's last price. Buys and sells alternate,
    so the day's value is the product of the prices sold at over those bought at,
    leaving out a first sell with nothing held. That is a plain sum of logarithms,
    so a busy symbol is summed up in parts and never sorted. With a price of 0 or less in the
    day, ``equity`` and ``hold_equity`` are NULL.
    """
    price, action, at = F.col("price"), F.col("action"), F.struct("ts", "seq")
    trade = F.when(action.isin("buy", "sell"), at)
    log = F.ln(F.when(price > 0, price))
    days = decisions.groupBy("symbol", utc_date("ts").alias("bar_date")).agg(
        F.count(F.when(action == "buy", 1)).alias("buys"),
        F.coalesce(F.sum(F.when(action == "sell", log).when(action == "buy", -log)), F.lit(0.0)).alias("_sum"),
        F.min(F.when(trade.isNotNull(), F.struct("ts", "seq", "action", "price"))).alias("_first_trade"),
        F.max(F.when(trade.isNotNull(), F.struct("ts", "seq", "action", "price"))).alias("_last_trade"),
        F.min(F.struct("ts", "seq", "price")).alias("_first"),
        F.max(F.struct("ts", "seq", "price")).alias("_last"),
        F.min("price").alias("_least"),
    )
    positive = lambda c: F.ln(F.when(F.col(c) > 0, F.col(c)))
    unheld = F.when(F.col("_first_trade.action") == "sell", positive("_first_trade.price")).otherwise(0.0)
    left = F.when(F.col("_last_trade.action") == "buy", positive("_last.price")).otherwise(0.0)
    return days.select(
        "symbol",
        "bar_date",
        "buys",
        F.when(F.col("_least") > 0, F.exp(F.col("_sum") - unheld + left)).alias("equity"),
        F.when(F.col("_least") > 0, F.col("_last.price") / F.col("_first.price")).alias("hold_equity"),
    )


def signal_restatements(live: DataFrame, final: DataFrame) -> DataFrame:
    """Days on which the decision given live and the one from all prices differ, at least one of them a trade."""
    sides = [
        d.select("symbol", "bar_date", F.col("close").alias(f"{name}_close"), F.col("action").alias(f"{name}_action"))
        for name, d in (("live", live), ("final", final))
    ]
    is_trade = lambda name: F.coalesce(F.col(f"{name}_action").isin("buy", "sell"), F.lit(False))
    both = sides[0].join(sides[1], ["symbol", "bar_date"], "full")
    return both.where((is_trade("live") | is_trade("final")) & ~F.col("live_action").eqNullSafe(F.col("final_action")))
