"""Declared schemas of the raw input tables and typed readers.

Inputs are always read with their declared schema (no inference), so a
malformed file fails loudly and Parquet scans prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

INSTRUMENTS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("basket", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("listed_on", T.DateType()),
        T.StructField("price_decimals", T.IntegerType()),
    ]
)

DAILY_BARS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("bar_date", T.DateType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

FEED_PAYLOADS = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)

QUOTE_TICKS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("seq", T.LongType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("size", T.LongType()),
        T.StructField("venue", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "instruments": INSTRUMENTS,
    "daily_bars": DAILY_BARS,
    "feed_payloads": FEED_PAYLOADS,
    "quote_ticks": QUOTE_TICKS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_instruments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "instruments")


def read_daily_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "daily_bars")


def read_feed_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_payloads")


def read_quote_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "quote_ticks")
