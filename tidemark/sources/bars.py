"""Vendor daily bars: raw scans and the clean bars table.

The vendor table holds repeated rows, late fetches and revisions of the same
(symbol, bar_date). The clean table keeps one row per key: the latest fetch
wins, ties go to the greater close with NULL lowest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import nan_to_null


def history_scan(
    bars: DataFrame, symbols: Sequence[str], start: str, end: str
) -> DataFrame:
    """Raw bars for ``symbols`` dated ``start``..``end`` (both inclusive), as stored.

    The symbol list and the date range become Parquet pushed filters.
    """
    return bars.where(
        F.col("symbol").isin(list(symbols))
        & F.col("bar_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    ).select(
        "symbol",
        "bar_date",
        nan_to_null("close").alias("close"),
        "fetched_at",
    )


def close_projection(bars: DataFrame) -> DataFrame:
    """Only symbol, bar_date and close (NaN as NULL), in that order; every row kept."""
    return bars.select("symbol", "bar_date", nan_to_null("close").alias("close"))


def clean_bars(bars: DataFrame) -> DataFrame:
    """One bar per (symbol, bar_date): latest ``fetched_at``, then greater close, NULL lowest.

    A grouped ``max_by`` combines partially on the map side, so a hot symbol is
    spread over its many dates and exact repeats collapse before the shuffle.
    """
    close = nan_to_null("close")
    ranked = F.struct(
        F.col("fetched_at").alias("f"),
        close.isNotNull().alias("has_close"),
        close.alias("c"),
        F.col("volume").isNotNull().alias("has_volume"),
        F.col("volume").alias("v"),
    )
    return (
        bars.where(F.col("symbol").isNotNull() & F.col("bar_date").isNotNull())
        .groupBy("symbol", "bar_date")
        .agg(F.max(ranked).alias("kept"))
        .select(
            "symbol",
            "bar_date",
            F.col("kept.c").alias("close"),
            F.col("kept.v").alias("volume"),
            F.col("kept.f").alias("fetched_at"),
        )
    )


def clean_closes(bars: DataFrame) -> DataFrame:
    """The clean bars reduced to the (symbol, bar_date, close) series."""
    return clean_bars(bars).select("symbol", "bar_date", "close")


def bars_in_range(clean: DataFrame, start: str, end: str) -> DataFrame:
    return clean.where(
        F.col("bar_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    )
