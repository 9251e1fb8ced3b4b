"""Column expressions shared by the operators.

Everything here is a plain ``pyspark.sql.functions`` expression, so it stays
inside whole-stage code generation and runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Closes are exact decimals of at most six places, so six places of fixed point
# represent every price exactly and keep averages comparable without rounding noise.
PRICE_SCALE = 6


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """A double column with NaN read as NULL."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_DAY))
    return F.date_from_unix_date(days.cast("int"))


def utc_micros_of_day(d: str | Column) -> Column:
    """Microseconds since the epoch of midnight UTC starting date ``d``."""
    return F.unix_date(col(d)).cast("long") * F.lit(MICROS_PER_DAY)


def utc_interval_start(ts: str | Column, minutes: int) -> Column:
    """Start of the fixed ``minutes``-long interval, aligned to 00:00 UTC, holding ``ts``."""
    width = minutes * 60_000_000
    micros = F.unix_micros(col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def price_units(c: str | Column, scale: int = PRICE_SCALE) -> Column:
    """A price as an exact count of 10^-scale units, so window sums are exact integers."""
    return F.round(col(c) * F.lit(10**scale)).cast("long")


def regime_name(num: str | Column) -> Column:
    """+1 / -1 regime codes as the strings ``higher`` / ``lower``."""
    n = col(num)
    return F.when(n == 1, F.lit("higher")).when(n == -1, F.lit("lower"))


def trade_message(action: str | Column, day: str | Column, symbol: str | Column) -> Column:
    """Recommendation text: ``<yyyy-MM-dd> buy|sell <symbol>`` or the no-trade line."""
    a = col(action)
    text = F.concat_ws(" ", F.date_format(col(day), "yyyy-MM-dd"), a, F.lower(col(symbol)))
    return F.when(a.isin("buy", "sell"), text).otherwise(F.lit("No trade recommended"))

