"""Streaming jobs: live feed decode, live bars, streaming crossovers and tick streams.

Sources are folders of landed Parquet files read with ``readStream`` and a
declared schema; ``max_files_per_trigger`` bounds a micro-batch. Every query
has a checkpoint, so a stopped one resumes where it left off, and its output
holds each row once. The jobs drain what has landed (``availableNow``) and
return the stored output; :func:`start_crossover` and
:func:`start_intraday_crossover` keep running instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.columns import price_units, trade_message, utc_date
from tidemark.operators import ticks as tick_ops
from tidemark.plans import crossover as xo
from tidemark.plans import evaluation
from tidemark.sources import bars as vendor
from tidemark.sources import feed, store, tables
from tidemark.streaming import live

DECISION_COLUMNS = ("symbol", "bar_date", "close", "sma_fast", "sma_slow", "cmp", "regime", "action")


# ---------------------------------------------------------------- sources and sinks


def read_landed(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the Parquet files landing in ``folder`` (oldest first), which may be a pattern."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def drain_to_table(df: DataFrame, path: str, checkpoint: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Process everything available now into a Parquet file sink, stop, and return the stored table, empty if nothing has landed."""
    writer = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.trigger(availableNow=True).start(path).awaitTermination()
    return df.sparkSession.read.schema(df.schema).parquet(path)


def start_with(df: DataFrame, handler, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Start ``foreachBatch(handler)``: on what is available now, or on what has landed ``every`` so often until stopped."""
    writer = df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handler)
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()


def drain_with(df: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now through ``foreachBatch(handler)``, then stop."""
    start_with(df, handler, checkpoint).awaitTermination()


# ---------------------------------------------------------------- live feed


def decoded_stream(payloads: DataFrame) -> DataFrame:
    """The batch decoder applied to a payload stream (pure column expressions)."""
    return feed.decode_payloads(payloads)


def run_feed_stream_ingest(spark: SparkSession, payloads: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Append accepted bars and quarantined payloads to two tables, each with its own checkpoint."""
    decoded = decoded_stream(payloads)
    accepted = drain_to_table(feed.accepted_rows(decoded), out + "/accepted", out + "/_checkpoints/accepted")
    rejected = drain_to_table(feed.rejected_rows(decoded), out + "/quarantine", out + "/_checkpoints/quarantine")
    return accepted, rejected


def accepted_stream(payloads: DataFrame) -> DataFrame:
    return feed.accepted_rows(decoded_stream(payloads))


def live_rows(accepted: DataFrame) -> DataFrame:
    """Accepted live bars to be taken per symbol in (received_at, payload_id) order."""
    return accepted.select(
        "symbol",
        F.unix_date("bar_date").cast("bigint").alias("k1"),
        F.lit(0).cast("bigint").alias("k2"),
        F.col("close").alias("price"),
        F.unix_micros("received_at").alias("a"),
        F.col("payload_id").alias("b"),
        F.lit(0).cast("bigint").alias("c"),
        F.col("payload_id").alias("row_id"),
    )


def _day(key: str):
    return F.date_from_unix_date(F.col(key).cast("int"))


def taken_bars(taken: DataFrame) -> DataFrame:
    return taken.select("symbol", _day("k1").alias("bar_date"), F.col("price").alias("close"), F.timestamp_micros("a").alias("received_at"))


def decisions(taken: DataFrame) -> DataFrame:
    return taken.withColumns({"bar_date": _day("k1"), "close": F.col("price")}).select(*DECISION_COLUMNS)


def late_rows(late: DataFrame) -> DataFrame:
    return late.select(
        F.col("row_id").alias("payload_id"),
        "symbol",
        _day("k1").alias("bar_date"),
        F.col("price").alias("close"),
        F.timestamp_micros("a").alias("received_at"),
        _day("last_k1").alias("last_taken_date"),
    )


def history_state(history: DataFrame, tail_rows: int = xo.HISTORY_ROWS) -> DataFrame:
    """Each symbol's starting state from its filled calendar history.

    ``hist_units`` holds the last ``tail_rows`` closes in date order (NULLs
    kept), ``hist_k1`` the last calendar day and ``hist_regime`` the seed
    (+1 higher, -1 lower, NULL). Built with a bounded ``collect_list`` of at
    most ``tail_rows`` values per symbol.
    """
    from pyspark.sql import Window

    seed = xo.regime_seed(xo.history_indicators(history)).select(
        "symbol", F.when(F.col("regime") == "higher", 1).when(F.col("regime") == "lower", -1).alias("hist_regime")
    )
    w = Window.partitionBy("symbol").orderBy(F.col("bar_date").desc())
    tail = history.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= tail_rows)
    packed = tail.groupBy("symbol").agg(
        F.max("bar_date").alias("_last"),
        F.sort_array(F.collect_list(F.struct("bar_date", price_units(F.col("close")).alias("u")))).alias("_t"),
    )
    return packed.join(seed, "symbol", "left").select(
        "symbol",
        F.unix_date("_last").cast("long").alias("hist_k1"),
        F.lit(None).cast("long").alias("hist_k2"),
        F.transform("_t", lambda s: s["u"]).alias("hist_units"),
        "hist_regime",
    )


def live_window(accepted: DataFrame, cutoff: str, end: str) -> DataFrame:
    after = F.date_add(F.lit(cutoff).cast("date"), 1)
    return accepted.where(F.col("bar_date").between(after, F.lit(end).cast("date")))


# ---------------------------------------------------------------- ticks


def tick_rows(ticks: DataFrame) -> DataFrame:
    """Priced ticks to be taken per symbol in (received_at, ts, seq) order."""
    return ticks.where(F.col("price").isNotNull()).select(
        "symbol",
        F.unix_micros("ts").alias("k1"),
        F.col("seq").alias("k2"),
        "price",
        F.unix_micros("received_at").alias("a"),
        F.unix_micros("ts").alias("b"),
        F.col("seq").alias("c"),
        F.col("seq").alias("row_id"),
    )


def tick_decisions(taken: DataFrame) -> DataFrame:
    return taken.withColumns({"seq": F.col("k2"), "ts": F.timestamp_micros("k1")}).select(*xo.INTRADAY_COLUMNS)


UNIQUE_TICK_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("size", T.LongType()),
        T.StructField("venue", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("seq_block", T.LongType()),
        T.StructField("sym_bucket", T.IntegerType()),
    ]
)
CLOSE_UPDATES = "symbol string, bar_date date, last struct<ts: timestamp, seq: bigint, price: double>, ticks bigint, batch_id bigint"
TICK_COLUMNS = ("symbol", "seq", "ts", "price", "size", "venue", "received_at")
KEY_PARTITIONS = ("seq_block", "sym_bucket")

# Ticks per sequence block and symbol hash buckets of the stored key table.
# Sequence numbers rise with time per symbol, so a micro-batch of recent ticks
# touches few blocks; together with the bucket that bounds what it reads back.
SEQ_BLOCK = 1 << 16
SYMBOL_BUCKETS = 64


def _with_key_partitions(df: DataFrame) -> DataFrame:
    return df.withColumn("seq_block", F.floor(F.col("seq") / F.lit(SEQ_BLOCK)).cast("long")).withColumn(
        "sym_bucket", F.pmod(F.xxhash64("symbol"), F.lit(SYMBOL_BUCKETS)).cast("int")
    )


def fresh_unique_ticks(spark: SparkSession, batch: DataFrame, path: str) -> DataFrame:
    """The batch's first received copy of each (symbol, seq) not yet stored at ``path``.

    Only the stored partitions whose (block, bucket) the batch touches are read:
    their short list is taken from the batch and turned into partition filters.
    """
    unique = _with_key_partitions(tick_ops.tick_dedup(batch).drop("copies"))
    touched = unique.select(*KEY_PARTITIONS).distinct().collect()
    blocks = sorted({r["seq_block"] for r in touched})
    buckets = sorted({r["sym_bucket"] for r in touched})
    stored = (
        spark.read.schema(UNIQUE_TICK_SCHEMA)
        .parquet(path)
        .where(F.col("seq_block").isin(blocks) & F.col("sym_bucket").isin(buckets))
        .select(*KEY_PARTITIONS, "symbol", "seq")
    )
    return unique.join(stored, [*KEY_PARTITIONS, "symbol", "seq"], "left_anti")


def append_ticks(ticks: DataFrame, path: str) -> None:
    # Rows of a partition meet first, so each partition gets one file per batch.
    ticks.select(*[f.name for f in UNIQUE_TICK_SCHEMA.fields]).repartition(*KEY_PARTITIONS).write.mode("append").partitionBy(
        *KEY_PARTITIONS
    ).parquet(path)


def unique_tick_writer(spark: SparkSession, path: str):
    """A ``foreachBatch`` handler appending each (symbol, seq) once to the table at ``path``.

    Within a batch the first received copy wins (ties as in batch dedup);
    across batches the stored table itself is the memory, so no streaming
    state grows, however late a copy arrives. An append is one atomic job, so
    a batch retried after a crash finds its own rows and writes nothing twice.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_ticks(fresh_unique_ticks(spark, batch, path), path)

    return handle


def daily_close_writer(spark: SparkSession, ticks_path: str, updates_path: str):
    """A ``foreachBatch`` handler keeping daily closes from priced ticks, each (symbol, seq) once.

    Each batch appends, tagged with its id, the partial close and count of its
    fresh ticks per (symbol, day), then the fresh ticks themselves. A retry
    after a crash between the two writes recomputes the same partials under
    the same id (dropped again on read); after both, nothing is fresh. Both
    writes see the same stored ticks, so ``fresh`` is the same set for each.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = fresh_unique_ticks(spark, batch.where(F.col("price").isNotNull()), ticks_path)
        partial = fresh.groupBy("symbol", utc_date("ts").alias("bar_date")).agg(
            F.max(F.struct("ts", "seq", "price")).alias("last"), F.count(F.lit(1)).alias("ticks")
        )
        partial.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(updates_path)
        append_ticks(fresh, ticks_path)

    return handle


def daily_closes(updates: DataFrame) -> DataFrame:
    """The daily bars from the partials log: one partial per (symbol, day, batch), then combined.

    A retry after a half-stored batch finds fewer fresh ticks and logs a
    smaller partial, so the one with the most ticks counts.
    """
    most = updates.groupBy("symbol", "bar_date", "batch_id").agg(F.max(F.struct("ticks", "last")).alias("most"))
    once = most.select("symbol", "bar_date", "most.*")
    return once.groupBy("symbol", "bar_date").agg(
        F.max("last").alias("last"), F.sum("ticks").alias("ticks")
    ).select("symbol", "bar_date", F.col("last.price").alias("close"), "ticks")


def init_table(spark: SparkSession, schema: T.StructType | str, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Create an empty table, unless there is one, so there is something to read before the first batch."""
    if not store.exists(spark, path):
        store.write_table(spark.createDataFrame([], schema), path, partition_by)


# ---------------------------------------------------------------- jobs over a folder of tables
#
# With ``run_dir``, a later call resumes from that folder's checkpoint: it takes
# only what has landed since, and returns the whole stored result.


def _source(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A raw table as a stream, be it one file or a folder of files.

    Streams take a plain path for a folder. A pattern, here of one choice, fits both.
    """
    pattern = f"{tables_dir.rstrip('/')}/{name}.{{parquet}}"
    return read_landed(spark, pattern, tables.SCHEMAS[name], "*", max_files)


def _history(spark: SparkSession, tables_dir: str, start: str, cutoff: str, run: str) -> DataFrame:
    clean = vendor.clean_closes(tables.read_daily_bars(spark, tables_dir))
    hist = xo.prepared_history(clean, tables.read_instruments(spark, tables_dir), start, cutoff)
    return store.store_once(spark, history_state(hist), run + "/history_state")


def feed_stream_ingest(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    run = store.new_run_dir(spark, "feed_stream_ingest", run_dir)
    acc, rej = run_feed_stream_ingest(spark, _source(spark, tables_dir, "feed_payloads"), run)
    accepted = acc.select(
        "payload_id", "received_at", "symbol", "bar_date", "close", F.lit(None).cast("string").alias("reject_reason")
    )
    rejected = rej.select(
        "payload_id",
        "received_at",
        F.lit(None).cast("string").alias("symbol"),
        F.lit(None).cast("date").alias("bar_date"),
        F.lit(None).cast("double").alias("close"),
        "reject_reason",
    )
    return accepted.unionByName(rejected)


def stream_bars(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Live bars as taken: each one dated after all that its symbol had before."""
    run = store.new_run_dir(spark, "stream_bars", run_dir)
    handler = live.batch_writer(run, lambda batch: live_rows(accepted_stream(batch)), store_input=True)
    drain_with(_source(spark, tables_dir, "feed_payloads"), handler, run + "/_checkpoint")
    return taken_bars(live.stored(spark, run, "taken"))


def start_crossover(
    spark: SparkSession,
    tables_dir: str,
    run_dir: str,
    every: str | None = None,
    start: str = "2023-10-01",
    cutoff: str = "2023-12-31",
    end: str = "2025-08-22",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the live crossover: payloads dated after ``cutoff`` up to ``end`` go on from the history before.

    With ``every`` (such as ``"1 minute"``) it keeps looking for new payloads
    until it is stopped; ``decisions(live.stored(spark, run_dir, "taken"))``
    shows what it has decided so far.
    """
    clean = vendor.clean_closes(tables.read_daily_bars(spark, tables_dir))
    history = xo.prepared_history(clean, tables.read_instruments(spark, tables_dir), start, cutoff)
    tail = store.store_once(spark, live.history_tail(history), run_dir + "/history")
    handler = live.batch_writer(run_dir, lambda batch: live_rows(live_window(accepted_stream(batch), cutoff, end)), tail, store_input=True)
    source = _source(spark, tables_dir, "feed_payloads", max_files_per_trigger)
    return start_with(source, handler, run_dir + "/_checkpoint", every)


def start_intraday_crossover(
    spark: SparkSession, tables_dir: str, run_dir: str, every: str | None = None, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Start the crossover on arriving ticks; ``every`` and the stored result are as in :func:`start_crossover`."""
    source = _source(spark, tables_dir, "quote_ticks", max_files_per_trigger)
    return start_with(source, live.batch_writer(run_dir, tick_rows, seed_first=True), run_dir + "/_checkpoint", every)


def _crossover_run(spark: SparkSession, tables_dir: str, job: str, run_dir: str | None) -> str:
    run = store.new_run_dir(spark, job, run_dir)
    start_crossover(spark, tables_dir, run).awaitTermination()
    return run


def stream_crossover(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """One decision per symbol and live day, as taken."""
    run = _crossover_run(spark, tables_dir, "stream_crossover", run_dir)
    return decisions(live.stored(spark, run, "taken"))


def stream_sma(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Both averages of each live day, as taken."""
    run = _crossover_run(spark, tables_dir, "stream_sma", run_dir)
    return decisions(live.stored(spark, run, "taken")).select(*DECISION_COLUMNS[:6])


def stream_trade_alerts(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """A message for each buy and sell."""
    run = _crossover_run(spark, tables_dir, "stream_trade_alerts", run_dir)
    trades = decisions(live.stored(spark, run, "taken")).where(F.col("action").isin("buy", "sell"))
    return trades.select("symbol", "bar_date", trade_message("action", "bar_date", "symbol").alias("message"))


def stream_late_quarantine(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Live bars that came too late or repeat a day, with the last day taken before them."""
    run = _crossover_run(spark, tables_dir, "stream_late_quarantine", run_dir)
    return late_rows(live.stored(spark, run, "late"))


def stream_intraday_crossover(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """One decision per tick taken, but for each symbol's first."""
    run = store.new_run_dir(spark, "stream_intraday_crossover", run_dir)
    start_intraday_crossover(spark, tables_dir, run).awaitTermination()
    return tick_decisions(live.stored(spark, run, "taken"))


def day_trading_backtest(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """What day trading on the intraday stream's decisions would have earned per symbol and day."""
    return evaluation.day_trading_backtest(stream_intraday_crossover(spark, tables_dir, run_dir))


def stream_tick_dedup(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    run = store.new_run_dir(spark, "stream_tick_dedup", run_dir)
    path = run + "/ticks"
    init_table(spark, UNIQUE_TICK_SCHEMA, path, KEY_PARTITIONS)
    drain_with(_source(spark, tables_dir, "quote_ticks"), unique_tick_writer(spark, path), run + "/_checkpoint")
    return spark.read.schema(UNIQUE_TICK_SCHEMA).parquet(path).select(*TICK_COLUMNS)


def stream_daily_close(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    run = store.new_run_dir(spark, "stream_daily_close", run_dir)
    init_table(spark, UNIQUE_TICK_SCHEMA, run + "/ticks", KEY_PARTITIONS)
    init_table(spark, CLOSE_UPDATES, run + "/updates")
    handler = daily_close_writer(spark, run + "/ticks", run + "/updates")
    drain_with(_source(spark, tables_dir, "quote_ticks"), handler, run + "/_checkpoint")
    return daily_closes(spark.read.parquet(run + "/updates"))


def stream_basket_crossover(
    spark: SparkSession,
    tables_dir: str,
    start: str = "2023-10-01",
    cutoff: str = "2023-12-31",
    end: str = "2025-08-22",
    run_dir: str | None = None,
) -> DataFrame:
    """Streaming crossover deciding a live day only once every basket member has a close."""
    from tidemark.operators import align
    from tidemark.streaming import baskets

    run = store.new_run_dir(spark, "stream_basket_crossover", run_dir)
    members = store.store_once(
        spark, align.basket_members(tables.read_instruments(spark, tables_dir)), run + "/members"
    )
    history = store.store_once(
        spark, baskets.basket_history(_history(spark, tables_dir, start, cutoff, run), members), run + "/baskets"
    )
    live = live_window(accepted_stream(_source(spark, tables_dir, "feed_payloads")), cutoff, end)
    decided = drain_to_table(baskets.basket_decisions(live, members, history), run + "/signals", run + "/_checkpoint")
    return decided.select(*DECISION_COLUMNS)
