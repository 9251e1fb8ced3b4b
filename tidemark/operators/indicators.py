"""Moving averages and crossover decisions on daily series.

A clean daily series holds at most one row per symbol and calendar day, so a
window partitioned by symbol is bounded by the length of the calendar (about
1,800 rows for five years), never by the volume of raw data: a hot symbol has
more repeats and revisions, which the cleaning aggregate collapses map-side,
but not more days. Daily operators therefore use a plain per-symbol window,
one sort for every frame of the same ordering. Intraday series, whose length
does grow with the data, use the block-partitioned operators of
:mod:`tidemark.operators.ordered` instead.

Averages are taken over trailing ``ROWS`` frames: the current row and the
``rows - 1`` before it. NULL prices take a slot but are not averaged, and an
all-NULL frame gives NULL. Sums run over exact integer price units, so
``cmp``, the sign of fast minus slow, is exact: equal averages tie.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import price_units, regime_name
from tidemark.operators.ordered import exact_comparison, mean_of_units, move_code, seed_code

FAST_ROWS = 11
SLOW_ROWS = 41

_UNBOUNDED = Window.unboundedPreceding


def series_window(keys: Sequence[str] = ("symbol",), order: Sequence[str] = ("bar_date",)) -> Window:
    return Window.partitionBy(*keys).orderBy(*order)


def trailing_mean(price: str, rows: int, w: Window) -> Column:
    """Mean of the non-NULL prices in the current row and the ``rows - 1`` before it."""
    units = price_units(F.col(price))
    frame = w.rowsBetween(-(rows - 1), 0)
    return mean_of_units(F.sum(units).over(frame), F.count(units).over(frame))


def with_averages(
    df: DataFrame,
    fast_rows: int = FAST_ROWS,
    slow_rows: int = SLOW_ROWS,
    keys: Sequence[str] = ("symbol",),
    order: Sequence[str] = ("bar_date",),
    price: str = "close",
) -> DataFrame:
    """Add ``sma_fast``, ``sma_slow`` and the exact comparison ``cmp``."""
    w = series_window(keys, order)
    units = price_units(F.col(price))
    fast = w.rowsBetween(-(fast_rows - 1), 0)
    slow = w.rowsBetween(-(slow_rows - 1), 0)
    sf, nf = F.sum(units).over(fast), F.count(units).over(fast)
    ss, ns = F.sum(units).over(slow), F.count(units).over(slow)
    return df.select(
        "*",
        mean_of_units(sf, nf).alias("sma_fast"),
        mean_of_units(ss, ns).alias("sma_slow"),
        exact_comparison(sf, nf, ss, ns).alias("cmp"),
    )


def sma_column(
    df: DataFrame,
    name: str,
    rows: int,
    keys: Sequence[str] = ("symbol",),
    order: Sequence[str] = ("bar_date",),
    price: str = "close",
) -> DataFrame:
    """Add one trailing mean named ``name`` over ``rows`` rows."""
    return df.withColumn(name, trailing_mean(price, rows, series_window(keys, order)))


def with_regimes(
    df: DataFrame,
    code: Column,
    keys: Sequence[str] = ("symbol",),
    order: Sequence[str] = ("bar_date",),
) -> DataFrame:
    """Carry the regime along each series and name each row's action.

    ``code`` is +1 (higher) or -1 (lower) on a row that sets the regime and
    NULL on a row that keeps it. ``regime`` is the regime after the row.
    ``action`` is ``buy`` on a move from lower to higher, ``sell`` from higher
    to lower and ``hold`` otherwise, including while the regime is still NULL,
    so buys and sells alternate.
    """
    w = series_window(keys, order)
    after = F.last(code, ignorenulls=True).over(w.rowsBetween(_UNBOUNDED, 0))
    before = F.last(code, ignorenulls=True).over(w.rowsBetween(_UNBOUNDED, -1))
    out = df.select("*", after.alias("_after"), before.alias("_before"))
    a, b = F.col("_after"), F.col("_before")
    action = (
        F.when(b.isNull(), F.lit("hold"))
        .when((b == -1) & (a == 1), F.lit("buy"))
        .when((b == 1) & (a == -1), F.lit("sell"))
        .otherwise(F.lit("hold"))
    )
    return out.withColumn("regime", regime_name(a)).withColumn("action", action).drop("_after")


def first_row_seeded(
    df: DataFrame, keys: Sequence[str] = ("symbol",), order: Sequence[str] = ("bar_date",)
) -> DataFrame:
    """Crossover decisions where each series' first row seeds the regime and is dropped.

    Needs ``cmp``. The seed sets higher for cmp 1 and lower for 0 or -1; a
    NULL seed leaves the regime NULL until the first non-zero cmp.
    """
    w = series_window(keys, order)
    first = F.row_number().over(w) == 1
    marked = df.withColumn("_first", first)
    code = F.when(F.col("_first"), seed_code(F.col("cmp"))).otherwise(move_code(F.col("cmp")))
    return with_regimes(marked, code, keys, order).where(~F.col("_first")).drop("_first", "_before")


DECISION_COLUMNS = ("symbol", "bar_date", "close", "sma_fast", "sma_slow", "cmp", "regime", "action")
INDICATOR_COLUMNS = ("symbol", "bar_date", "close", "sma_fast", "sma_slow", "cmp")


def indicators(clean: DataFrame, fast_rows: int = FAST_ROWS, slow_rows: int = SLOW_ROWS) -> DataFrame:
    """Averages and cmp for every clean bar, without calendar filling."""
    return with_averages(clean.select("symbol", "bar_date", "close"), fast_rows, slow_rows).select(
        *INDICATOR_COLUMNS
    )


def crossover_signals(indicator_rows: DataFrame) -> DataFrame:
    """Batch crossover over indicator rows, each symbol's first row as seed."""
    return first_row_seeded(indicator_rows).select(*DECISION_COLUMNS)


def latest_snapshot(indicator_rows: DataFrame) -> DataFrame:
    """Each symbol's row with the greatest bar_date.

    A grouped ``max`` of a struct led by the date is a map-side-combined
    aggregate, not a per-symbol sort.
    """
    fields = [c for c in indicator_rows.columns if c not in ("symbol", "bar_date")]
    latest = F.max(F.struct("bar_date", *fields)).alias("r")
    return indicator_rows.groupBy("symbol").agg(latest).select(
        "symbol", F.col("r.bar_date").alias("bar_date"), *[F.col(f"r.{c}").alias(c) for c in fields]
    )
