"""The moving-average crossover job and the reports built on its decisions.

The job has two phases:

* **History.** Per symbol the newest ``history_rows`` clean bars between
  ``start`` and ``cutoff`` are put on a calendar running from ``start`` to the
  basket's latest history date, and a missing close takes the previous day's
  close once (fills never chain).
* **Live.** The accepted live bars dated after ``cutoff`` are kept only on
  days on which every member of the symbol's basket has a close.

Averages run over the calendar rows followed by the kept live rows. The last
calendar row seeds the regime; every live row gets regime and action. All of
it is one lazy plan: the per-symbol window is bounded by the number of days in
the history and live ranges, and every other step is a grouped aggregate or
an equi-join on the symbol or basket keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import price_units, regime_name, trade_message
from tidemark.operators import align, indicators, series
from tidemark.operators import ordered
from tidemark.operators.indicators import DECISION_COLUMNS, FAST_ROWS, SLOW_ROWS
from tidemark.operators.ordered import move_code, seed_code
from tidemark.sources.bars import bars_in_range

HISTORY_ROWS = 40
FAST_CHOICES = (5, 11, 21)
SLOW_CHOICES = (41, 61, 101)

_UNBOUNDED = Window.unboundedPreceding


def prepared_history(
    clean: DataFrame,
    instruments: DataFrame,
    start: str,
    cutoff: str,
    history_rows: int | None = HISTORY_ROWS,
    fill_limit: int | None = 1,
) -> DataFrame:
    """History bars capped, put on the basket calendar and filled: ``symbol, bar_date, close``."""
    in_range = bars_in_range(clean, start, cutoff)
    capped = series.last_n_bars(in_range, history_rows) if history_rows else in_range.select(
        "symbol", "bar_date", "close"
    )
    spine = align.calendar_spine(capped, instruments, start)
    return align.forward_fill(align.calendar_align(capped, spine), fill_limit)


def kept_live_bars(live: DataFrame, instruments: DataFrame, cutoff: str, end: str) -> DataFrame:
    """Live bars after ``cutoff`` up to ``end`` on complete basket days: ``symbol, bar_date, close``."""
    after = F.date_add(F.lit(cutoff).cast("date"), 1)
    dated = live.where(F.col("bar_date").between(after, F.lit(end).cast("date")))
    members = align.basket_members(instruments)
    return align.complete_basket_days(dated, members).select("symbol", "bar_date", "close")


def history_indicators(
    history: DataFrame, fast_rows: int = FAST_ROWS, slow_rows: int = SLOW_ROWS
) -> DataFrame:
    """Averages and cmp over the filled calendar history."""
    return indicators.with_averages(history, fast_rows, slow_rows).select(*indicators.INDICATOR_COLUMNS)


def regime_seed(history_rows: DataFrame) -> DataFrame:
    """Each symbol's last history row: higher if cmp is 1, lower if 0 or -1, NULL if NULL."""
    last = indicators.latest_snapshot(history_rows.select("symbol", "bar_date", "cmp"))
    return last.select("symbol", "bar_date", regime_name(seed_code(F.col("cmp"))).alias("regime"))


def decide_live(
    history: DataFrame,
    live: DataFrame,
    fast_rows: int = FAST_ROWS,
    slow_rows: int = SLOW_ROWS,
    keep_history: bool = False,
) -> DataFrame:
    """Averages, regime and action over history rows followed by live rows.

    The last history row of each symbol seeds the regime; a symbol without
    history starts with a NULL regime. Only live rows are returned unless
    ``keep_history``.
    """
    rows = history.select("symbol", "bar_date", "close", F.lit(True).alias("_hist")).unionByName(
        live.select("symbol", "bar_date", "close", F.lit(False).alias("_hist"))
    )
    w = indicators.series_window()
    with_ma = indicators.with_averages(rows, fast_rows, slow_rows).withColumn(
        "_seed", F.col("_hist") & F.coalesce(~F.lead("_hist").over(w), F.lit(True))
    )
    cmp = F.col("cmp")
    code = F.when(F.col("_seed"), seed_code(cmp)).when(~F.col("_hist"), move_code(cmp))
    decided = indicators.with_regimes(with_ma, code)
    if not keep_history:
        decided = decided.where(~F.col("_hist"))
    return decided.select(*DECISION_COLUMNS)


def crossover_job(
    clean: DataFrame,
    live: DataFrame,
    instruments: DataFrame,
    start: str,
    cutoff: str,
    end: str,
    history_rows: int = HISTORY_ROWS,
) -> DataFrame:
    """The whole crossover: one decision per symbol and kept live day."""
    history = prepared_history(clean, instruments, start, cutoff, history_rows)
    kept = kept_live_bars(live, instruments, cutoff, end)
    return decide_live(history, kept)


def sma_refresh(
    history: DataFrame,
    new_rows: DataFrame,
    fast_rows: int = FAST_ROWS,
    slow_rows: int = SLOW_ROWS,
) -> DataFrame:
    """Averages for new rows from only the last ``slow_rows - 1`` history rows per symbol.

    Trailing frames reach back at most ``max(fast_rows, slow_rows) - 1`` rows,
    so the result equals a full recompute while the window sorts only the tail.
    """
    tail = max(fast_rows, slow_rows) - 1
    w = Window.partitionBy("symbol").orderBy(F.col("bar_date").desc())
    recent = history.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= tail)
    rows = recent.select("symbol", "bar_date", "close", F.lit(True).alias("_hist")).unionByName(
        new_rows.select("symbol", "bar_date", "close", F.lit(False).alias("_hist"))
    )
    return (
        indicators.with_averages(rows, fast_rows, slow_rows)
        .where(~F.col("_hist"))
        .select(*indicators.INDICATOR_COLUMNS)
    )


def signal_messages(decisions: DataFrame) -> DataFrame:
    """Recommendation text for each decision."""
    return decisions.select(
        "symbol", "bar_date", trade_message("action", "bar_date", "symbol").alias("message")
    )


def trades(decisions: DataFrame) -> DataFrame:
    return decisions.where(F.col("action").isin("buy", "sell")).select("symbol", "bar_date", "action")


def signal_counts(decisions: DataFrame) -> DataFrame:
    """Buys, sells, holds and the first and last trade date per symbol."""
    is_trade = F.col("action").isin("buy", "sell")
    return decisions.groupBy("symbol").agg(
        F.count(F.when(F.col("action") == "buy", 1)).alias("buys"),
        F.count(F.when(F.col("action") == "sell", 1)).alias("sells"),
        F.count(F.when(F.col("action") == "hold", 1)).alias("holds"),
        F.min(F.when(is_trade, F.col("bar_date"))).alias("first_trade"),
        F.max(F.when(is_trade, F.col("bar_date"))).alias("last_trade"),
    )


def _trade_rows(decisions: DataFrame) -> DataFrame:
    return decisions.where(F.col("action").isin("buy", "sell")).select(
        "symbol", "bar_date", "close", "action"
    )


def crossover_round_trips(decisions: DataFrame) -> DataFrame:
    """Each buy with the first later sell of its symbol and the round trip's return.

    Only trade rows are windowed (a small fraction of decisions, bounded per
    symbol by the days of the live period); the next sell after a buy is the
    first sell in the rows that follow it.
    """
    w = Window.partitionBy("symbol").orderBy("bar_date").rowsBetween(1, Window.unboundedFollowing)
    is_sell = F.col("action") == "sell"
    nxt = F.first(F.when(is_sell, F.struct("bar_date", "close")), ignorenulls=True).over(w)
    paired = _trade_rows(decisions).withColumn("_s", nxt).where(F.col("action") == "buy")
    bc, sc = F.col("close"), F.col("_s.close")
    ret = F.when(bc.isNotNull() & sc.isNotNull() & (bc != 0), sc / bc - 1)
    return paired.select(
        "symbol",
        F.col("bar_date").alias("buy_date"),
        bc.alias("buy_close"),
        F.col("_s.bar_date").alias("sell_date"),
        sc.alias("sell_close"),
        ret.alias("ret"),
    )


def signal_alternation_audit(decisions: DataFrame) -> DataFrame:
    """Buys or sells that repeat the previous trade of their symbol (none in a correct job)."""
    w = Window.partitionBy("symbol").orderBy("bar_date")
    t = _trade_rows(decisions)
    return (
        t.withColumn("_pa", F.lag("action").over(w))
        .withColumn("previous_date", F.lag("bar_date").over(w))
        .where(F.col("_pa") == F.col("action"))
        .select("symbol", "bar_date", "action", "previous_date")
    )


def current_regimes(decisions: DataFrame, seed: DataFrame) -> DataFrame:
    """Per seeded symbol: the latest live date and the regime after it, else the seed regime."""
    last = decisions.groupBy("symbol").agg(F.max(F.struct("bar_date", "regime")).alias("_l"))
    return seed.join(last, "symbol", "left").select(
        "symbol",
        F.col("_l.bar_date").alias("last_date"),
        F.when(F.col("_l").isNotNull(), F.col("_l.regime")).otherwise(F.col("regime")).alias("regime"),
    )


def signal_report(decisions: DataFrame, instruments: DataFrame) -> DataFrame:
    """Trades with the instrument's name (trimmed, NULL if empty), exchange and currency."""
    name = F.regexp_replace("name", r"^\s+|\s+$", "")
    info = instruments.select(
        "symbol",
        F.when(F.length(name) > 0, name).alias("name"),
        "exchange",
        "currency",
    )
    return trades(decisions).join(info, "symbol", "left").select(
        "symbol", "bar_date", "action", "name", "exchange", "currency"
    )


def _pair_rows(per_symbol: DataFrame, pairs: list[tuple[int, int]]) -> DataFrame:
    """One row per symbol and pair with its buys and sells, from columns ``p<f>_<s>_up`` and ``p<f>_<s>_down``."""
    rows = F.array(
        *[
            F.struct(
                F.lit(f).alias("fast_rows"),
                F.lit(s).alias("slow_rows"),
                F.col(f"p{f}_{s}_up").alias("buys"),
                F.col(f"p{f}_{s}_down").alias("sells"),
            )
            for f, s in pairs
        ]
    )
    return per_symbol.select("symbol", F.inline(rows))


def _with_pair_codes(framed: DataFrame, seed: Column, pairs: list[tuple[int, int]]) -> DataFrame:
    """Add each pair's regime code ``p<f>_<s>``, from sums ``_s<n>`` and counts ``_n<n>``; ``seed`` marks first rows.

    Comparisons become columns first: codes that repeat them nine times over
    are too much code for the JVM to compile, and run many times slower.
    """
    cmp = lambda f, s: ordered.exact_comparison(F.col(f"_s{f}"), F.col(f"_n{f}"), F.col(f"_s{s}"), F.col(f"_n{s}"))
    compared = framed.select("symbol", ordered.POS, ordered.BLOCK, *[cmp(f, s).alias(f"p{f}_{s}") for f, s in pairs])
    code = lambda c: F.when(seed, seed_code(c)).otherwise(move_code(c))
    return compared.withColumns({f"p{f}_{s}": code(F.col(f"p{f}_{s}")) for f, s in pairs})


def pair_regimes(clean: DataFrame, fast_choices: tuple[int, ...], slow_choices: tuple[int, ...]) -> DataFrame:
    """Regime and action of every bar for every (fast, slow) frame pair, each series' first row as seed.

    Also has ``_before`` (the regime code before the row), ``close`` and
    ``_previous`` (the close of the row before).

    All frame sums come from one per-symbol sort; the pairs are then exploded
    into rows so one windowed pass over ``(symbol, fast, slow)`` carries every
    regime. Daily bars per symbol are bounded by the trading days, and the
    pair keys spread the carry over more tasks than the symbols alone would.
    """
    w = indicators.series_window()
    units = price_units(F.col("close"))
    sums = {}
    for n in sorted(set(fast_choices) | set(slow_choices)):
        frame = w.rowsBetween(-(n - 1), 0)
        sums[n] = (F.sum(units).over(frame), F.count(units).over(frame))
    base = clean.select(
        "symbol",
        "bar_date",
        "close",
        F.lag("close").over(w).alias("_previous"),
        F.row_number().over(w).alias("_rn"),
        *[v.alias(f"_s{n}") for n, (v, _) in sums.items()],
        *[c.alias(f"_n{n}") for n, (_, c) in sums.items()],
    )
    pairs = F.array(
        *[
            F.struct(
                F.lit(f).alias("fast_rows"),
                F.lit(s).alias("slow_rows"),
                ordered.exact_comparison(F.col(f"_s{f}"), F.col(f"_n{f}"), F.col(f"_s{s}"), F.col(f"_n{s}")).alias("cmp"),
            )
            for f in fast_choices
            for s in slow_choices
        ]
    )
    long = base.select("symbol", "bar_date", "close", "_previous", "_rn", F.explode(pairs).alias("p")).select(
        "symbol", "bar_date", "close", "_previous", "_rn", "p.fast_rows", "p.slow_rows", "p.cmp"
    )
    code = F.when(F.col("_rn") == 1, seed_code(F.col("cmp"))).otherwise(move_code(F.col("cmp")))
    return indicators.with_regimes(long, code, keys=("symbol", "fast_rows", "slow_rows"))


def window_sweep(
    clean: DataFrame,
    fast_choices: tuple[int, ...] = FAST_CHOICES,
    slow_choices: tuple[int, ...] = SLOW_CHOICES,
) -> DataFrame:
    """Buy and sell counts per symbol for every (fast, slow) frame pair."""
    decided = pair_regimes(clean, fast_choices, slow_choices)
    return decided.groupBy("symbol", "fast_rows", "slow_rows").agg(
        F.count(F.when(F.col("action") == "buy", 1)).alias("buys"),
        F.count(F.when(F.col("action") == "sell", 1)).alias("sells"),
    )


INTRADAY_COLUMNS = ("symbol", "seq", "ts", "price", "sma_fast", "sma_slow", "cmp", "regime", "action")


def intraday_decisions(
    clean_ticks: DataFrame,
    fast_rows: int = FAST_ROWS,
    slow_rows: int = SLOW_ROWS,
    block_rows: int = ordered.DEFAULT_BLOCK_ROWS,
    stage=None,
) -> DataFrame:
    """Crossover on clean ticks ordered by (ts, seq), seed row included (``_pos == 0``).

    Tick volume per symbol grows with the data, so this runs on the
    block-partitioned operators: rows are numbered over sorted ranges and
    windowed within fixed-size blocks of positions.
    """
    return ordered.crossover_rows(
        clean_ticks, ["symbol"], ["ts", "seq"], "price", fast_rows, slow_rows, block_rows, stage
    )


def intraday_crossover(
    clean_ticks: DataFrame, block_rows: int = ordered.DEFAULT_BLOCK_ROWS, stage=None
) -> DataFrame:
    """One decision per clean tick except each symbol's first."""
    d = intraday_decisions(clean_ticks, block_rows=block_rows, stage=stage)
    return d.where(F.col(ordered.POS) > 0).select(*INTRADAY_COLUMNS)


def intraday_current_regimes(
    clean_ticks: DataFrame, block_rows: int = ordered.DEFAULT_BLOCK_ROWS, stage=None
) -> DataFrame:
    """Each symbol's last clean tick with its averages, regime and action (NULL for a lone seed)."""
    positioned = ordered.add_position(clean_ticks, ["symbol"], ["ts", "seq"], stage)
    averaged = ordered.add_moving_averages(positioned, ["symbol"], "price", FAST_ROWS, SLOW_ROWS, block_rows)
    last = ordered.last_rows(averaged, ["symbol"], ordered.row_code())
    return last.withColumn("action", F.when(F.col(ordered.POS) > 0, F.col("action"))).select(*INTRADAY_COLUMNS)


def intraday_window_sweep(
    clean_ticks: DataFrame,
    fast_choices: tuple[int, ...] = FAST_CHOICES,
    slow_choices: tuple[int, ...] = SLOW_CHOICES,
    block_rows: int = ordered.DEFAULT_BLOCK_ROWS,
    stage=None,
) -> DataFrame:
    """Buy and sell counts per symbol for every (fast, slow) frame pair on clean ticks.

    Ticks are ordered by (ts, seq) and each symbol's first tick seeds every
    pair's regime, as in ``intraday_crossover``. Positions are taken once;
    every frame size is summed and all pairs' moves are counted in one pass
    over the block partitions, so the tick rows are sorted twice whatever the
    number of pairs and are never multiplied by it. Counts per symbol become
    one row per pair at the end.
    """
    ticks_in = clean_ticks.select("symbol", "ts", "seq", "price")
    positioned = ordered.add_position(ticks_in, ["symbol"], ["ts", "seq"], stage)
    units = positioned.select("symbol", ordered.POS, price_units(F.col("price")).alias("units"))
    sizes = sorted(set(fast_choices) | set(slow_choices))
    framed = ordered.add_block_sums(units, ["symbol"], F.col("units"), sizes, block_rows)
    pairs = [(f, s) for f in fast_choices for s in slow_choices]
    coded = _with_pair_codes(framed, F.col(ordered.POS) == 0, pairs)
    return _pair_rows(ordered.count_moves(coded, ["symbol"], [f"p{f}_{s}" for f, s in pairs]), pairs)


def interval_crossover(
    interval_bars: DataFrame, block_rows: int = ordered.DEFAULT_BLOCK_ROWS, stage=None
) -> DataFrame:
    """Crossover on fixed-interval closing bars, each symbol's first bar as seed."""
    d = ordered.crossover_rows(
        interval_bars, ["symbol"], ["interval_start"], "close", FAST_ROWS, SLOW_ROWS, block_rows, stage
    )
    return d.where(F.col(ordered.POS) > 0).select(
        "symbol", "interval_start", "close", "sma_fast", "sma_slow", "cmp", "regime", "action"
    )


def daily_crossover(bars: DataFrame) -> DataFrame:
    """Crossover on any daily bar series: averages without filling, first bar seeds."""
    return indicators.crossover_signals(indicators.indicators(bars))

