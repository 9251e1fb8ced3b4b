"""Caps, previews, appends and audits of daily bar series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import nan_to_null


def last_n_bars(clean: DataFrame, n: int = 40) -> DataFrame:
    """Each symbol's ``n`` newest bars, NULL closes included; all of them if fewer.

    ``row_number() <= n`` over a date-descending window is planned as a
    ``WindowGroupLimit`` before the shuffle, so each map task already keeps
    only ``n`` rows per symbol.
    """
    w = Window.partitionBy("symbol").orderBy(F.col("bar_date").desc())
    return (
        clean.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= n)
        .select("symbol", "bar_date", "close")
    )


def ordered_preview(clean: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` bars by (bar_date, symbol); a top-k, not a full sort."""
    return clean.select("symbol", "bar_date", "close").orderBy("bar_date", "symbol").limit(n)


def append_bars(*frames: DataFrame) -> DataFrame:
    """UNION ALL of bar frames by column name; duplicates are kept."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def bar_revisions(raw: DataFrame) -> DataFrame:
    """Vendor bars whose rows hold two or more distinct closes (NULL counts as one).

    First and last values come from the smallest and greatest ``fetched_at``;
    equal fetch times go to the greater close, NULL lowest.
    """
    close = nan_to_null("close")
    # The greatest struct at both ends: NULL sorts lowest, so ties go to the greater close.
    latest = F.struct(F.col("fetched_at").alias("f"), close.alias("c"))
    earliest = F.struct((-F.unix_micros("fetched_at")).alias("back"), close.alias("c"), F.col("fetched_at").alias("f"))
    return (
        raw.where(F.col("symbol").isNotNull() & F.col("bar_date").isNotNull())
        .groupBy("symbol", "bar_date")
        .agg(
            F.count_distinct(close).alias("_nn"),
            F.max(close.isNull().cast("int")).alias("_null"),
            F.max(earliest).alias("_first"),
            F.max(latest).alias("_last"),
        )
        .withColumn("versions", (F.col("_nn") + F.col("_null")).cast("long"))
        .where(F.col("versions") >= 2)
        .select(
            "symbol",
            "bar_date",
            "versions",
            F.col("_first.c").alias("first_close"),
            F.col("_first.f").alias("first_fetched"),
            F.col("_last.c").alias("last_close"),
            F.col("_last.f").alias("last_fetched"),
        )
    )


def bar_gaps(clean: DataFrame) -> DataFrame:
    """Weekdays inside each symbol's first..last bar_date with no usable close.

    The calendar per symbol is generated from its two bounds, so the work is
    one row per day of each symbol's span, never a join of all pairs.
    """
    span = clean.groupBy("symbol").agg(F.min("bar_date").alias("_a"), F.max("bar_date").alias("_b"))
    days = span.select("symbol", F.explode(F.sequence("_a", "_b")).alias("bar_date")).where(
        F.dayofweek("bar_date").between(2, 6)
    )
    usable = clean.where(F.col("close").isNotNull()).select("symbol", "bar_date")
    return days.join(usable, ["symbol", "bar_date"], "left_anti")


def stale_symbols(clean: DataFrame, instruments: DataFrame, as_of: str, limit_days: int = 5) -> DataFrame:
    """Listed symbols whose latest bar on or before ``as_of`` is over ``limit_days`` old, or absent."""
    cutoff = F.lit(as_of).cast("date")
    latest = (
        clean.where(F.col("bar_date") <= cutoff)
        .groupBy("symbol")
        .agg(F.max("bar_date").alias("latest_date"))
    )
    return (
        instruments.select("symbol")
        .join(latest, "symbol", "left")
        .withColumn("days_stale", F.datediff(cutoff, F.col("latest_date")).cast("int"))
        .where(F.col("latest_date").isNull() | (F.col("days_stale") > limit_days))
        .select("symbol", "latest_date", "days_stale")
    )


def bars_upsert(stored: DataFrame, live: DataFrame) -> DataFrame:
    """The stored bars with accepted live bars replacing them on the same (symbol, bar_date).

    A live bar wins even when its close is NULL and is marked ``source =
    'live'``; other stored rows keep their source (``history`` if the stored
    table has none). Merging the output again with the same live bars gives
    the same table, so a rerun is harmless. The merge is a full outer join on
    the key.
    """
    origin = F.col("source") if "source" in stored.columns else F.lit("history")
    h = stored.select("symbol", "bar_date", F.col("close").alias("_hc"), origin.alias("_hs"))
    lv = live.select("symbol", "bar_date", F.col("close").alias("_lc"), F.lit(True).alias("_l"))
    is_live = F.coalesce(F.col("_l"), F.lit(False))
    return h.join(lv, ["symbol", "bar_date"], "full").select(
        "symbol",
        "bar_date",
        F.when(is_live, F.col("_lc")).otherwise(F.col("_hc")).alias("close"),
        F.when(is_live, F.lit("live")).otherwise(F.col("_hs")).alias("source"),
    )
