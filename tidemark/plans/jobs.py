"""Runnable jobs over a folder of raw tables.

Every function here takes ``(spark, tables_dir)``, reads the raw tables with
their declared schemas (:mod:`tidemark.sources.tables`), and returns the
result DataFrame. Jobs whose output is a stored table write it under a fresh
run folder in the shared checkpoint folder and return the table as read back.
Defaults of the date parameters are those of the bundled sample tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import align, indicators, series, ticks
from tidemark.plans import crossover as xo
from tidemark.plans import evaluation
from tidemark.sources import bars as vendor
from tidemark.sources import feed, partitions, store, tables

HISTORY_START = "2023-10-01"
HISTORY_CUTOFF = "2023-12-31"
LIVE_END = "2025-08-22"
PAIR = ("QZV", "QZW")


# ---------------------------------------------------------------- inputs


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vendor.clean_bars(tables.read_daily_bars(spark, tables_dir))


def _clean_closes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clean(spark, tables_dir).select("symbol", "bar_date", "close")


def _accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.accepted_rows(feed.decode_payloads(tables.read_feed_payloads(spark, tables_dir)))


def _live(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.latest_live_bars(_accepted(spark, tables_dir))


def _clean_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ticks.clean_ticks(tables.read_quote_ticks(spark, tables_dir))


# ---------------------------------------------------------------- vendor history


def history_scan(
    spark: SparkSession,
    tables_dir: str,
    symbols: tuple[str, ...] = PAIR,
    start: str = "2023-01-03",
    end: str = "2023-03-04",
) -> DataFrame:
    """Raw vendor bars for a symbol list and date range, as stored (NaN read as NULL)."""
    return vendor.history_scan(tables.read_daily_bars(spark, tables_dir), symbols, start, end)


def close_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """symbol, bar_date, close of every raw vendor row."""
    return vendor.close_projection(tables.read_daily_bars(spark, tables_dir))


def history_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean bars written as a table partitioned by year, returned as stored."""
    clean = _clean(spark, tables_dir).withColumn("year", F.year("bar_date"))
    path = store.new_run_dir(spark, "history_load") + "/bars"
    return store.write_and_reread(
        spark, clean, path, ("year",), ("symbol", "bar_date", "close", "volume", "fetched_at")
    )


def bar_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.bar_revisions(tables.read_daily_bars(spark, tables_dir))


def bar_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.bar_gaps(_clean_closes(spark, tables_dir))


def stale_symbols(
    spark: SparkSession, tables_dir: str, as_of: str = HISTORY_CUTOFF, limit_days: int = 5
) -> DataFrame:
    return series.stale_symbols(
        _clean_closes(spark, tables_dir), tables.read_instruments(spark, tables_dir), as_of, limit_days
    )


def last_n_bars(
    spark: SparkSession, tables_dir: str, n: int = 40, start: str = "2023-01-01", end: str = "2023-12-31"
) -> DataFrame:
    return series.last_n_bars(vendor.bars_in_range(_clean_closes(spark, tables_dir), start, end), n)


def ordered_preview(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return series.ordered_preview(_clean_closes(spark, tables_dir), n)


def next_fetch_windows(
    spark: SparkSession, tables_dir: str, steps: int = 600, first_offset: int = 1
) -> DataFrame:
    return align.next_fetch_windows(_clean_closes(spark, tables_dir), steps, first_offset)


def prices_wide(spark: SparkSession, tables_dir: str, symbols: tuple[str, ...] = PAIR) -> DataFrame:
    return align.prices_wide(_clean_closes(spark, tables_dir), symbols)


def prices_long(spark: SparkSession, tables_dir: str, symbols: tuple[str, ...] = PAIR) -> DataFrame:
    return align.prices_long(prices_wide(spark, tables_dir, symbols), symbols)


def pair_outer_align(
    spark: SparkSession, tables_dir: str, left: str = PAIR[0], right: str = PAIR[1]
) -> DataFrame:
    return align.pair_outer_align(_clean_closes(spark, tables_dir), left, right)


def indicators_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Averages and cmp for every clean bar, written partitioned by year."""
    rows = indicators.indicators(_clean_closes(spark, tables_dir)).withColumn("year", F.year("bar_date"))
    path = store.new_run_dir(spark, "indicators_build") + "/indicators"
    return store.write_and_reread(spark, rows, path, ("year",), indicators.INDICATOR_COLUMNS)


def sma_textbook_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indicators.indicators(_clean_closes(spark, tables_dir), fast_rows=10, slow_rows=40)


def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indicators.latest_snapshot(indicators.indicators(_clean_closes(spark, tables_dir)))


def crossover_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indicators.crossover_signals(indicators.indicators(_clean_closes(spark, tables_dir)))


def window_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    return xo.window_sweep(_clean_closes(spark, tables_dir))


# ---------------------------------------------------------------- baskets and calendars


def basket_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The members table, written and returned as stored."""
    members = align.basket_members(tables.read_instruments(spark, tables_dir))
    path = store.new_run_dir(spark, "basket_members") + "/members"
    return store.write_and_reread(spark, members, path)


def latest_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return align.latest_date(_clean_closes(spark, tables_dir), tables.read_instruments(spark, tables_dir))


def _history_bars(spark: SparkSession, tables_dir: str, start: str, cutoff: str) -> DataFrame:
    return vendor.bars_in_range(_clean_closes(spark, tables_dir), start, cutoff)


def calendar_spine(
    spark: SparkSession, tables_dir: str, start: str = HISTORY_START, cutoff: str = HISTORY_CUTOFF
) -> DataFrame:
    return align.calendar_spine(
        _history_bars(spark, tables_dir, start, cutoff), tables.read_instruments(spark, tables_dir), start
    )


def calendar_align(
    spark: SparkSession, tables_dir: str, start: str = HISTORY_START, cutoff: str = HISTORY_CUTOFF
) -> DataFrame:
    history = _history_bars(spark, tables_dir, start, cutoff)
    spine = align.calendar_spine(history, tables.read_instruments(spark, tables_dir), start)
    return align.calendar_align(history, spine)


def forward_fill(spark: SparkSession, tables_dir: str, limit: int | None = 1) -> DataFrame:
    return align.forward_fill(calendar_align(spark, tables_dir), limit)


def forward_fill_unbounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return align.forward_fill(calendar_align(spark, tables_dir), None)


def sma_fast(spark: SparkSession, tables_dir: str, rows: int = indicators.FAST_ROWS) -> DataFrame:
    filled = forward_fill(spark, tables_dir)
    return indicators.sma_column(filled, "sma_fast", rows).select("symbol", "bar_date", "sma_fast")


def sma_slow(spark: SparkSession, tables_dir: str, rows: int = indicators.SLOW_ROWS) -> DataFrame:
    filled = forward_fill(spark, tables_dir)
    return indicators.sma_column(filled, "sma_slow", rows).select("symbol", "bar_date", "sma_slow")


def basket_wide_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return align.basket_wide_export(_clean_closes(spark, tables_dir), tables.read_instruments(spark, tables_dir))


# ---------------------------------------------------------------- live feed


def feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode every payload once; store accepted bars and the quarantine; return the decode result."""
    decoded = feed.decode_payloads(tables.read_feed_payloads(spark, tables_dir))
    stored = feed.store_decoded(spark, decoded, store.new_run_dir(spark, "feed_ingest") + "/feed")
    return stored.select(*feed.FEED_INGEST_COLUMNS)


def typed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.typed_ingest(tables.read_feed_payloads(spark, tables_dir))


def payload_reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.payload_reject_summary(feed.decode_payloads(tables.read_feed_payloads(spark, tables_dir)))


def payload_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.payload_redeliveries(tables.read_feed_payloads(spark, tables_dir))


def feed_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.feed_corrections(_accepted(spark, tables_dir))


def approx_payload_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate landing-delay quantiles (seconds after the bar's day ends) per source and month."""
    from tidemark.functions.columns import utc_micros_of_day

    acc = _accepted(spark, tables_dir)
    delay = F.floor(
        (F.unix_micros("received_at") - utc_micros_of_day(F.date_add("bar_date", 1))) / F.lit(1_000_000)
    ).cast("long")
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99], ticks.QUANTILE_ACCURACY)
    return (
        acc.groupBy("source", F.trunc("bar_date", "month").alias("bar_month"))
        .agg(F.count(F.lit(1)).alias("payloads"), q.alias("q"))
        .select(
            "source",
            "bar_month",
            "payloads",
            F.col("q")[0].alias("p50_s"),
            F.col("q")[1].alias("p90_s"),
            F.col("q")[2].alias("p99_s"),
        )
    )


def complete_basket_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    members = align.basket_members(tables.read_instruments(spark, tables_dir))
    return align.complete_basket_days(_live(spark, tables_dir).select("symbol", "bar_date", "close"), members)


def basket_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    members = align.basket_members(tables.read_instruments(spark, tables_dir))
    return align.basket_completeness(_live(spark, tables_dir), members)


BAR_TABLE = "symbol string, bar_date date, close double, source string"
TRADE_TABLE = "symbol string, bar_date date, action string"


def bars_upsert(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Merge the live bars into the stored bars table, year by year, and return the table.

    A table that isn't there yet begins with the clean history. With
    ``run_dir``, a later call updates that folder's table: it reads only the
    years that have live bars, and writes only those that change.
    """
    path, live = store.new_run_dir(spark, "bars_upsert", run_dir), _live(spark, tables_dir)
    if not store.exists(spark, f"{path}/versions"):
        history = _clean_closes(spark, tables_dir).withColumn("source", F.lit("history"))
        partitions.update(spark, path, history, "year(bar_date)", BAR_TABLE)
    years = [str(r[0]) for r in live.select(F.year("bar_date")).distinct().collect()]
    merged = series.bars_upsert(partitions.read(spark, path, BAR_TABLE, years), live)
    partitions.update(spark, path, merged, "year(bar_date)", BAR_TABLE, among=years)
    return partitions.read(spark, path, BAR_TABLE)


def backfill_requests(
    spark: SparkSession, tables_dir: str, start: str = "2019-01-01", end: str = LIVE_END, limit: int = 40
) -> DataFrame:
    """The fewest vendor requests that fetch every missing daily price of every listed symbol."""
    bars = series.bars_upsert(_clean_closes(spark, tables_dir), _live(spark, tables_dir))
    return align.backfill_requests(bars, tables.read_instruments(spark, tables_dir), start, end, limit)


def append_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    history = last_n_bars(spark, tables_dir).withColumn("origin", F.lit("history"))
    live = _accepted(spark, tables_dir).select("symbol", "bar_date", "close", F.lit("live").alias("origin"))
    return series.append_bars(history, live)


# ---------------------------------------------------------------- crossover job


def _job_inputs(spark: SparkSession, tables_dir: str):
    clean = _clean_closes(spark, tables_dir)
    instruments = tables.read_instruments(spark, tables_dir)
    return clean, instruments


def prepared_history(
    spark: SparkSession, tables_dir: str, start: str = HISTORY_START, cutoff: str = HISTORY_CUTOFF
) -> DataFrame:
    clean, instruments = _job_inputs(spark, tables_dir)
    return xo.prepared_history(clean, instruments, start, cutoff)


def regime_seed(
    spark: SparkSession, tables_dir: str, start: str = HISTORY_START, cutoff: str = HISTORY_CUTOFF
) -> DataFrame:
    """Seed regimes from the job's filled history, written and returned as stored."""
    seed = xo.regime_seed(xo.history_indicators(prepared_history(spark, tables_dir, start, cutoff)))
    path = store.new_run_dir(spark, "regime_seed") + "/seed"
    return store.write_and_reread(spark, seed, path)


def sma_refresh(spark: SparkSession, tables_dir: str, cutoff: str = HISTORY_CUTOFF) -> DataFrame:
    history = forward_fill(spark, tables_dir)
    new_rows = complete_basket_days(spark, tables_dir).where(F.col("bar_date") > F.lit(cutoff).cast("date"))
    return xo.sma_refresh(history, new_rows)


def run_crossover_job(
    spark: SparkSession,
    tables_dir: str,
    start: str = HISTORY_START,
    cutoff: str = HISTORY_CUTOFF,
    end: str = LIVE_END,
) -> dict[str, str]:
    """Run the whole job and store its tables; returns their paths.

    Writes the decoded feed (partitioned by ``accepted``; the rest is the
    quarantine), the regime seed and the signals table (partitioned by year,
    keyed by symbol and bar_date). Live bars are read back from the stored
    feed, so the JSON is decoded once.
    """
    run = store.new_run_dir(spark, "crossover_job")
    decoded = feed.decode_payloads(tables.read_feed_payloads(spark, tables_dir))
    accepted = feed.accepted_rows(feed.store_decoded(spark, decoded, run + "/feed").where("accepted"))
    clean, instruments = _job_inputs(spark, tables_dir)
    # The filled history feeds both the seed and the decisions; storing it once
    # keeps the calendar and fill from being computed twice.
    history = store.write_and_reread(spark, xo.prepared_history(clean, instruments, start, cutoff), run + "/history")
    store.write_table(xo.regime_seed(xo.history_indicators(history)), run + "/seed")
    kept = xo.kept_live_bars(feed.latest_live_bars(accepted), instruments, cutoff, end)
    signals = xo.decide_live(history, kept).withColumn("year", F.year("bar_date"))
    store.write_table(signals, run + "/signals", ("year",))
    return {name: f"{run}/{name}" for name in ("feed", "history", "seed", "signals")}


def crossover_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The job's decisions, as stored in its signals table."""
    paths = run_crossover_job(spark, tables_dir)
    return store.read_table(spark, paths["signals"]).select(*indicators.DECISION_COLUMNS)


def crossover_decisions(
    spark: SparkSession,
    tables_dir: str,
    start: str = HISTORY_START,
    cutoff: str = HISTORY_CUTOFF,
    end: str = LIVE_END,
) -> DataFrame:
    """The job's decisions as one lazy plan, without storing anything."""
    clean, instruments = _job_inputs(spark, tables_dir)
    return xo.crossover_job(clean, _live(spark, tables_dir), instruments, start, cutoff, end)


def crossover_for_symbols(
    spark: SparkSession,
    tables_dir: str,
    symbols: tuple[str, ...] = ("QZV", "FYYB"),
    start: str = HISTORY_START,
    cutoff: str = HISTORY_CUTOFF,
    end: str = LIVE_END,
) -> DataFrame:
    """The job's decisions for a list of symbols, reading only their own and their baskets' prices."""
    clean, instruments = _job_inputs(spark, tables_dir)
    needed = F.col("symbol").isin(align.symbols_with_baskets(instruments, symbols))
    decided = xo.crossover_job(clean.where(needed), _live(spark, tables_dir).where(needed), instruments, start, cutoff, end)
    return decided.where(F.col("symbol").isin(list(symbols)))


def crossover_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What following the job's recommendations would have earned, day by day."""
    return evaluation.crossover_backtest(crossover_decisions(spark, tables_dir))


def walk_forward_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's best frame pair of the year before, and its gain in the year."""
    return evaluation.walk_forward_sweep(series.bars_upsert(_clean_closes(spark, tables_dir), _live(spark, tables_dir)))


def _known_prices(spark: SparkSession, tables_dir: str, cutoff: str, end: str) -> DataFrame:
    after = F.date_add(F.lit(cutoff).cast("date"), 1)
    accepted = _accepted(spark, tables_dir).where(F.col("bar_date").between(after, F.lit(end).cast("date")))
    return evaluation.prices_as_known(accepted, align.basket_members(tables.read_instruments(spark, tables_dir)))


def live_decisions(
    spark: SparkSession,
    tables_dir: str,
    start: str = HISTORY_START,
    cutoff: str = HISTORY_CUTOFF,
    end: str = LIVE_END,
) -> DataFrame:
    """The decisions as given live, on the prices known when each basket day was complete."""
    return xo.decide_live(prepared_history(spark, tables_dir, start, cutoff), _known_prices(spark, tables_dir, cutoff, end))


def signal_fills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first price that could be had after each recommendation given live."""
    given = _known_prices(spark, tables_dir, HISTORY_CUTOFF, LIVE_END).select("symbol", "bar_date", "given_at")
    trades = live_decisions(spark, tables_dir).where(F.col("action").isin("buy", "sell")).join(given, ["symbol", "bar_date"])
    return evaluation.signal_fills(trades, ticks.tick_dedup(tables.read_quote_ticks(spark, tables_dir)))


def signal_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommendations given live that late or corrected prices would have changed."""
    return evaluation.signal_restatements(live_decisions(spark, tables_dir), crossover_decisions(spark, tables_dir))


def signal_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return xo.signal_messages(crossover_decisions(spark, tables_dir))


def signal_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return xo.signal_counts(crossover_decisions(spark, tables_dir))


def crossover_round_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return xo.crossover_round_trips(crossover_decisions(spark, tables_dir))


def signal_alternation_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return xo.signal_alternation_audit(crossover_decisions(spark, tables_dir))


def signal_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return xo.signal_report(crossover_decisions(spark, tables_dir), tables.read_instruments(spark, tables_dir))


def current_regimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean, instruments = _job_inputs(spark, tables_dir)
    seed = xo.regime_seed(xo.history_indicators(xo.prepared_history(clean, instruments, HISTORY_START, HISTORY_CUTOFF)))
    return xo.current_regimes(crossover_decisions(spark, tables_dir), seed)


def signal_sink(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Store the job's trades by year, replacing those stored before, and return the table.

    With ``run_dir``, a later call updates that folder's table and writes only
    the years that change. What was stored is compared with the trades.
    """
    path = store.new_run_dir(spark, "signal_sink", run_dir)
    trades = xo.trades(crossover_decisions(spark, tables_dir)).persist()
    partitions.update(spark, path, trades, "year(bar_date)", TRADE_TABLE)
    if partitions.update(spark, path, trades, "year(bar_date)", TRADE_TABLE):
        raise RuntimeError("trades table does not read back unchanged")
    trades.unpersist()
    return partitions.read(spark, path, TRADE_TABLE)


# ---------------------------------------------------------------- ticks


def tick_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    unique = ticks.tick_dedup(tables.read_quote_ticks(spark, tables_dir))
    path = store.new_run_dir(spark, "tick_dedup") + "/ticks"
    return store.write_and_reread(spark, unique, path)


def late_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ticks.late_ticks(ticks.tick_dedup(tables.read_quote_ticks(spark, tables_dir)))


def approx_tick_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ticks.latency_quantiles(ticks.tick_dedup(tables.read_quote_ticks(spark, tables_dir)))


def approx_symbols_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ticks.symbols_per_day(_clean_ticks(spark, tables_dir))


def approx_tick_price_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ticks.price_median(_clean_ticks(spark, tables_dir))


def tick_close_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    bars = ticks.tick_close_bars(_clean_ticks(spark, tables_dir))
    path = store.new_run_dir(spark, "tick_close_job") + "/bars"
    return store.write_and_reread(spark, bars, path)


def tick_interval_bars(spark: SparkSession, tables_dir: str, minutes: int = 5) -> DataFrame:
    return ticks.tick_interval_bars(_clean_ticks(spark, tables_dir), minutes)


def tick_close_crossover(spark: SparkSession, tables_dir: str) -> DataFrame:
    bars = ticks.tick_close_bars(_clean_ticks(spark, tables_dir)).select("symbol", "bar_date", "close")
    path = store.new_run_dir(spark, "tick_close_crossover") + "/signals"
    return store.write_and_reread(spark, xo.daily_crossover(bars), path)


def intraday_crossover(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = store.new_run_dir(spark, "intraday_crossover")
    signals = xo.intraday_crossover(_clean_ticks(spark, tables_dir), stage=store.stager(spark, run))
    return store.write_and_reread(spark, signals, run + "/signals")


def intraday_current_regimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = store.new_run_dir(spark, "intraday_current_regimes")
    return xo.intraday_current_regimes(_clean_ticks(spark, tables_dir), stage=store.stager(spark, run))


def intraday_window_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade counts per symbol and (fast, slow) frame pair on clean ticks."""
    run = store.new_run_dir(spark, "intraday_window_sweep")
    return xo.intraday_window_sweep(_clean_ticks(spark, tables_dir), stage=store.stager(spark, run))


def intraday_interval_crossover(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = store.new_run_dir(spark, "intraday_interval_crossover")
    return xo.interval_crossover(tick_interval_bars(spark, tables_dir), stage=store.stager(spark, run))


def tick_feed_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    tick_bars = ticks.tick_close_bars(_clean_ticks(spark, tables_dir)).select(
        "symbol", "bar_date", F.col("close").alias("tick_close")
    )
    live = _live(spark, tables_dir).select("symbol", "bar_date", F.col("close").alias("feed_close"))
    return tick_bars.join(live, ["symbol", "bar_date"]).withColumn(
        "diff", F.col("tick_close") - F.col("feed_close")
    )


def daily_incremental_crossover(
    spark: SparkSession,
    tables_dir: str,
    start: str = HISTORY_START,
    cutoff: str = HISTORY_CUTOFF,
    end: str = LIVE_END,
    run_dir: str | None = None,
) -> DataFrame:
    """The live phase run one day at a time from a stored state log; equals the crossover job.

    A later call with the same ``run_dir`` goes on after the last logged day.
    """
    from tidemark.plans import incremental
    from tidemark.streaming.jobs import history_state

    run = store.new_run_dir(spark, "daily_incremental_crossover", run_dir)
    clean, instruments = _job_inputs(spark, tables_dir)
    history = xo.prepared_history(clean, instruments, start, cutoff)
    state = store.store_once(spark, history_state(history), run + "/history_state")
    # Partitioned by day so that each day's step reads only its own bars, from one file however many there are.
    kept = store.write_and_reread(
        spark,
        xo.kept_live_bars(_live(spark, tables_dir), instruments, cutoff, end).repartition("bar_date"),
        f"{run}/kept-{uuid.uuid4().hex}",
        partition_by=("bar_date",),
    )
    incremental.run_days(spark, kept, state, run + "/log", cutoff)
    return incremental.decisions(spark, run + "/log")
