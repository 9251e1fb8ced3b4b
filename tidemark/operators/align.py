"""Baskets, calendars and alignment of daily series.

A basket is a group of symbols that share a calendar and advance together. A
symbol with no basket, or unknown to the instrument master, is a basket of
its own. Calendars are generated per symbol with ``explode(sequence(...))``,
so their size is set by the date range, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import col

_UNBOUNDED = Window.unboundedPreceding


def basket_members(instruments: DataFrame) -> DataFrame:
    """Each listed symbol with its resolved basket and the basket's member count.

    Text is kept as stored, so baskets differing only in case stay apart.
    """
    resolved = instruments.select("symbol", F.coalesce("basket", "symbol").alias("basket"))
    sizes = resolved.groupBy("basket").agg(F.count(F.lit(1)).alias("members"))
    return resolved.join(sizes, "basket").select("symbol", "basket", "members")


def symbols_with_baskets(instruments: DataFrame, symbols: tuple[str, ...]) -> list[str]:
    """The listed symbols and all other members of their baskets, which decide when their days are complete."""
    resolved = basket_members(instruments).select("symbol", "basket")
    wanted = resolved.where(F.col("symbol").isin(list(symbols))).select("basket").distinct()
    found = resolved.join(wanted, "basket", "left_semi").collect()
    # An unlisted symbol named like a basket belongs to it.
    return sorted({*symbols, *(r.symbol for r in found), *(r.basket for r in found)})


def with_basket(df: DataFrame, instruments: DataFrame) -> DataFrame:
    """Add ``basket`` to rows keyed by symbol: the listed basket, else the symbol itself.

    The instrument master is joined on symbol; Spark broadcasts it only when its
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    listed = instruments.select("symbol", F.col("basket").alias("_listed"))
    return df.join(listed, "symbol", "left").withColumn(
        "basket", F.coalesce("_listed", "symbol")
    ).drop("_listed")


def latest_date(clean: DataFrame, instruments: DataFrame) -> DataFrame:
    """The greatest bar_date of each basket's members, NULL closes included."""
    per_symbol = clean.groupBy("symbol").agg(F.max("bar_date").alias("latest_date"))
    return (
        with_basket(per_symbol, instruments)
        .groupBy("basket")
        .agg(F.max("latest_date").alias("latest_date"))
    )


def calendar_spine(history: DataFrame, instruments: DataFrame, start: str) -> DataFrame:
    """Every calendar day from ``start`` to the basket's latest date, per symbol with history.

    ``history`` is the bars the calendar is built for; a symbol whose basket's
    latest date is before ``start`` gets no rows (``sequence`` would count down).
    """
    first = F.lit(start).cast("date")
    per_symbol = history.groupBy("symbol").agg(F.max("bar_date").alias("_last"))
    based = with_basket(per_symbol, instruments)
    basket_end = based.groupBy("basket").agg(F.max("_last").alias("_end"))
    return (
        based.join(basket_end, "basket")
        .where(F.col("_end") >= first)
        .select("symbol", F.explode(F.sequence(first, F.col("_end"))).alias("bar_date"))
    )


def calendar_align(bars: DataFrame, spine: DataFrame) -> DataFrame:
    """Bars put on the spine: one row per spine row, NULL close where no bar."""
    return spine.join(bars.select("symbol", "bar_date", "close"), ["symbol", "bar_date"], "left")


def forward_fill(
    aligned: DataFrame, limit: int | None = 1, value: str = "close", order: str = "bar_date"
) -> DataFrame:
    """Fill a NULL ``value`` from the nearest non-NULL among the previous ``limit`` rows.

    ``limit=1`` fills only from the row just before, so fills never chain:
    Saturday takes Friday's close and Sunday stays NULL. ``limit=None`` fills
    from any earlier row; leading NULLs stay. The frame is per symbol on a
    calendar, so its length is bounded by the number of days.
    """
    w = Window.partitionBy("symbol").orderBy(order)
    lower = _UNBOUNDED if limit is None else -limit
    prior = F.last(value, ignorenulls=True).over(w.rowsBetween(lower, -1))
    return aligned.withColumn(value, F.coalesce(F.col(value), prior))


def prices_wide(clean: DataFrame, symbols: Sequence[str]) -> DataFrame:
    """One row per date with a column ``<symbol>_price`` per listed symbol, outer-aligned.

    ``pivot`` is given the explicit, short symbol list, so Spark neither scans
    for distinct values nor grows the row width with the data.
    """
    symbols = list(symbols)
    wide = (
        clean.where(F.col("symbol").isin(symbols))
        .groupBy("bar_date")
        .pivot("symbol", symbols)
        .agg(F.first("close", ignorenulls=True))
    )
    return wide.select(
        "bar_date", *[F.col(f"`{s}`").alias(f"{s.lower()}_price") for s in symbols]
    )


def prices_long(wide: DataFrame, symbols: Sequence[str]) -> DataFrame:
    """Split a wide price table back into one (symbol, bar_date, close) row per symbol and date."""
    columns = [f"{s.lower()}_price" for s in symbols]
    renamed = wide.select("bar_date", *[F.col(c).alias(s) for c, s in zip(columns, symbols)])
    return renamed.unpivot("bar_date", list(symbols), "symbol", "close").select(
        "symbol", "bar_date", "close"
    )


def pair_outer_align(clean: DataFrame, left: str, right: str) -> DataFrame:
    """Full outer join of two symbols' series on date, one merged date column."""
    lhs = clean.where(F.col("symbol") == left).select("bar_date", F.col("close").alias("left_close"))
    rhs = clean.where(F.col("symbol") == right).select("bar_date", F.col("close").alias("right_close"))
    return lhs.join(rhs, "bar_date", "full").select("bar_date", "left_close", "right_close")


def complete_basket_days(live: DataFrame, members: DataFrame) -> DataFrame:
    """Keep a (basket, day) only if every member has a non-NULL close that day.

    ``live`` holds one bar per (symbol, bar_date); ``members`` comes from
    :func:`basket_members`. A symbol missing from it is a basket of one. The
    count of closes is a window over (basket, day), whose partitions hold at
    most one row per basket member, so no join back is needed.
    """
    m = members.select("symbol", F.col("basket").alias("_b"), F.col("members").alias("_m"))
    tagged = live.join(m, "symbol", "left").select(
        "symbol",
        F.coalesce("_b", "symbol").alias("basket"),
        F.coalesce("_m", F.lit(1)).alias("_members"),
        "bar_date",
        "close",
    )
    day = Window.partitionBy("basket", "bar_date")
    return (
        tagged.withColumn("_have", F.count("close").over(day))
        .where(F.col("_have") >= F.col("_members"))
        .select("symbol", "basket", "bar_date", "close")
    )


def basket_completeness(live: DataFrame, members: DataFrame) -> DataFrame:
    """Per basket and month: days with any member bar, complete days and their share."""
    m = members.select("symbol", F.col("basket").alias("_b"), F.col("members").alias("_m"))
    tagged = live.join(m, "symbol", "left").select(
        F.coalesce("_b", "symbol").alias("basket"),
        F.coalesce("_m", F.lit(1)).alias("_members"),
        "bar_date",
        "close",
    )
    days = tagged.groupBy("basket", "bar_date").agg(
        (F.count("close") >= F.max("_members")).alias("complete")
    )
    return (
        days.groupBy("basket", F.trunc("bar_date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("active_days"),
            F.count(F.when(F.col("complete"), 1)).alias("complete_days"),
        )
        .withColumn("share", F.col("complete_days") / F.col("active_days"))
    )


def basket_wide_export(clean: DataFrame, instruments: DataFrame) -> DataFrame:
    """One row per basket and day with a map of member symbol to close (NULL kept)."""
    based = with_basket(clean.select("symbol", "bar_date", "close"), instruments)
    return based.groupBy("basket", "bar_date").agg(
        F.map_from_entries(F.collect_list(F.struct("symbol", "close"))).alias("prices")
    )


def next_fetch_windows(clean: DataFrame, steps: int = 600, first_offset: int = 1) -> DataFrame:
    """One-day ranges ``(d, d + 1)`` still to load after each symbol's latest bar.

    ``first_offset=2`` reproduces a cursor that advances twice before its first
    request.
    """
    latest = clean.groupBy("symbol").agg(F.max("bar_date").alias("_l"))
    k = F.explode(F.sequence(F.lit(0), F.lit(steps - 1))).alias("_k")
    return latest.select("symbol", "_l", k).select(
        "symbol",
        F.date_add(col("_l"), F.col("_k") + first_offset).alias("start_date"),
        F.date_add(col("_l"), F.col("_k") + first_offset + 1).alias("end_date"),
    )


def backfill_requests(bars: DataFrame, instruments: DataFrame, start: str, end: str, limit: int = 40) -> DataFrame:
    """The fewest requests of at most ``limit`` calendar days that cover every missing weekday of each instrument.

    A day is missing from the later of ``start`` and the listing date to
    ``end`` if ``bars`` has no close for it. Each request begins at the first
    missing day not yet covered, since no request could cover that day and
    reach farther, and ends at the last missing day that it covers. The days of
    a symbol are folded in date order; their number is bounded by the calendar.
    """
    first, last = F.greatest(F.lit(start).cast("date"), "listed_on"), F.lit(end).cast("date")
    span = instruments.select("symbol", first.alias("_a")).where(F.col("_a") <= last)
    days = span.select("symbol", F.explode(F.sequence("_a", last)).alias("bar_date")).where(F.dayofweek("bar_date").between(2, 6))
    priced = bars.where(F.col("close").isNotNull()).select("symbol", "bar_date")
    missing = days.join(priced, ["symbol", "bar_date"], "left_anti")
    listed = missing.groupBy("symbol").agg(F.array_sort(F.collect_list("bar_date")).alias("days"))
    # Each day next to the start of the request that covers it.
    starts = F.aggregate(
        "days",
        F.array().cast("array<date>"),
        lambda done, day: F.concat(
            done,
            F.array(F.when((F.size(done) > 0) & (day < F.date_add(F.try_element_at(done, F.lit(-1)), limit)), F.try_element_at(done, F.lit(-1))).otherwise(day)),
        ),
    )
    covered = listed.select("symbol", F.explode(F.arrays_zip("days", starts.alias("starts"))).alias("d"))
    return covered.groupBy("symbol", F.col("d.starts").alias("start_date")).agg(
        F.max("d.days").alias("end_date"), F.count(F.lit(1)).alias("missing_days")
    )
