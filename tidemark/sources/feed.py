"""Landed live-feed payloads: decoding, quarantine and the accepted live bars.

Each payload is JSON text that normally reads ``{"symbol", "date", "close"}``.
Decoding runs entirely in the JVM: fields are read as VARIANT values whose
types can be inspected, so a JSON number, a numeric string, ``null`` and a
boolean are told apart without a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import nan_to_null, utc_date
from tidemark.sources import store

# Reasons a payload is quarantined, in the order they are checked.
REJECT_REASONS = ("malformed", "missing_symbol", "bad_time", "bad_price")

_DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
_ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_PAIR = "array<struct<symbol:variant,date:variant,close:variant,mark:string>>"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_EDGE_SPACE = r"^\s+|\s+$"


def _with_fields(payloads: DataFrame) -> DataFrame:
    """Add typed candidate values and validity flags of the ``payload`` column.

    The JSON is parsed once, and each field extracted once in its own
    projection; the optimizer does not inline an expensive expression that
    later steps reference several times.

    The parser stops after a first complete value and ignores what follows. So
    the text is parsed as the first element of an array whose second element
    is a hash of the text: only text that is one value as a whole leaves
    exactly these two. Of repeated fields the last one counts.
    """
    mark = F.xxhash64("payload").cast("string")
    parsed = payloads.select(
        "*",
        mark.alias("_mark"),
        F.from_json(F.concat(F.lit("["), "payload", F.lit(',{"mark":"'), mark, F.lit('"}]')), _PAIR, _STRICT).alias("_p"),
    )
    fields = parsed.select(
        "*",
        ((F.size("_p") == 2) & F.col("_p")[0].isNotNull() & (F.col("_p")[1]["mark"] == F.col("_mark"))).alias("_is_object"),
        F.col("_p")[0]["symbol"].alias("_sv"),
        F.col("_p")[0]["date"].alias("_dv"),
        F.col("_p")[0]["close"].alias("_cv"),
    ).drop("_p", "_mark")
    typed = fields.select(
        "*",
        F.schema_of_variant("_sv").alias("_st"),
        F.try_variant_get("_sv", "$", "string").alias("_s"),
        F.schema_of_variant("_dv").alias("_dt"),
        F.try_variant_get("_dv", "$", "string").alias("_d"),
        F.schema_of_variant("_cv").alias("_ct"),
        F.try_variant_get("_cv", "$", "string").alias("_c"),
        F.try_variant_get("_cv", "$", "double").alias("_cd"),
    ).drop("_sv", "_dv", "_cv")
    ct = F.col("_ct")
    is_number = ct.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | ct.startswith("DECIMAL")
    is_numeric_text = (ct == "STRING") & (F.col("_c").rlike(_DECIMAL_TEXT) | (F.col("_c") == "NaN"))
    flagged = typed.select(
        "*",
        (F.col("_st") == "STRING").alias("_sym_is_string"),
        F.regexp_replace("_s", _EDGE_SPACE, "").alias("_sym_trim"),
        F.when(
            (F.col("_dt") == "STRING") & F.col("_d").rlike(_ISO_DATE_TEXT),
            F.try_to_date(F.col("_d"), "yyyy-MM-dd"),
        ).alias("_date"),
        (ct.isNull() | (ct == "VOID") | is_number | is_numeric_text).alias("_close_ok"),
        F.when(is_number | is_numeric_text, nan_to_null("_cd")).alias("_close"),
    )
    return flagged.drop("_st", "_dt", "_d", "_ct", "_c", "_cd")


def decode_payloads(payloads: DataFrame) -> DataFrame:
    """One row per payload with its decoded bar or the first reason it was rejected.

    Output: ``payload_id, received_at, symbol, bar_date, close, reject_reason``
    plus ``source`` and the raw ``payload`` text for the quarantine table.
    Accepted rows have a trimmed symbol, a real ``yyyy-MM-dd`` date and a double
    close that is NULL for an absent, ``null`` or NaN price.
    """
    f = _with_fields(payloads)
    reason = (
        F.when(~F.coalesce("_is_object", F.lit(False)), F.lit("malformed"))
        .when(
            ~F.coalesce(F.col("_sym_is_string") & (F.length("_sym_trim") > 0), F.lit(False)),
            F.lit("missing_symbol"),
        )
        .when(F.col("_date").isNull(), F.lit("bad_time"))
        .when(~F.coalesce("_close_ok", F.lit(False)), F.lit("bad_price"))
    )
    decided = f.withColumn("reject_reason", reason)
    accepted = F.col("reject_reason").isNull()
    return decided.select(
        "payload_id",
        "received_at",
        F.when(accepted, F.col("_sym_trim")).alias("symbol"),
        F.when(accepted, F.col("_date")).alias("bar_date"),
        F.when(accepted, F.col("_close")).alias("close"),
        "reject_reason",
        "source",
        "payload",
    )


FEED_INGEST_COLUMNS = ("payload_id", "received_at", "symbol", "bar_date", "close", "reject_reason")


def feed_ingest(payloads: DataFrame) -> DataFrame:
    """The decode result in its published column order."""
    return decode_payloads(payloads).select(*FEED_INGEST_COLUMNS)


def accepted_rows(decoded: DataFrame) -> DataFrame:
    """Accepted decoded payloads (repeats kept), with their source."""
    return decoded.where(F.col("reject_reason").isNull()).select(
        "payload_id", "received_at", "source", "symbol", "bar_date", "close"
    )


def rejected_rows(decoded: DataFrame) -> DataFrame:
    """Quarantined payloads: id, landing time, source, raw text and reason."""
    return decoded.where(F.col("reject_reason").isNotNull()).select(
        "payload_id", "received_at", "source", "payload", "reject_reason"
    )


def store_decoded(spark: SparkSession, decoded: DataFrame, path: str) -> DataFrame:
    """Store decoded payloads in one pass, accepted and rejected rows in partitions of their own, and read them back.

    Only rejected rows keep the raw text.
    """
    rejected = F.col("reject_reason").isNotNull()
    kept = decoded.withColumn("payload", F.when(rejected, F.col("payload"))).withColumn("accepted", ~rejected)
    store.write_table(kept, path, ("accepted",))
    # With the schema given, a feed without payloads can be read as well.
    return store.read_table(spark, path, kept.schema)


def typed_ingest(payloads: DataFrame) -> DataFrame:
    """Lenient cast of every JSON-object payload to the bars schema, nothing rejected.

    The symbol is kept untrimmed (NULL unless a JSON string), the date only if
    it is a real ``yyyy-MM-dd`` day, the close only if numeric; the average
    columns are typed NULLs to be filled later.
    """
    null_double = F.lit(None).cast("double")
    return _with_fields(payloads).where(F.coalesce("_is_object", F.lit(False))).select(
        "payload_id",
        F.when(F.col("_sym_is_string"), F.col("_s")).alias("symbol"),
        F.col("_date").alias("bar_date"),
        F.when(F.col("_close_ok"), F.col("_close")).alias("close"),
        null_double.alias("sma_fast"),
        null_double.alias("sma_slow"),
    )


def latest_live_bars(accepted: DataFrame) -> DataFrame:
    """One live bar per (symbol, bar_date): the latest ``received_at``, ties to the greater id.

    A grouped ``max`` of a struct combines map-side, so a hot symbol's many
    redeliveries collapse before the shuffle.
    """
    kept = F.max(F.struct("received_at", "payload_id", "close", "source")).alias("k")
    return accepted.groupBy("symbol", "bar_date").agg(kept).select(
        "symbol",
        "bar_date",
        F.col("k.close").alias("close"),
        F.col("k.received_at").alias("received_at"),
        F.col("k.payload_id").alias("payload_id"),
    )


def feed_corrections(accepted: DataFrame) -> DataFrame:
    """Live bars delivered with at least two distinct closes, with first and final value.

    Of several deliveries at the first or at the last time, the greater id counts.
    """
    order = F.struct("received_at", "payload_id")
    earliest = F.struct(-F.unix_micros("received_at"), "payload_id")
    return (
        accepted.groupBy("symbol", "bar_date")
        .agg(
            F.count_distinct(F.col("close")).alias("nn"),
            F.max(F.col("close").isNull().cast("int")).alias("has_null"),
            F.max_by("close", earliest).alias("first_close"),
            F.max_by("close", order).alias("last_close"),
        )
        .withColumn("versions", (F.col("nn") + F.col("has_null")).cast("long"))
        .where(F.col("versions") >= 2)
        .select("symbol", "bar_date", "versions", "first_close", "last_close")
    )


def payload_redeliveries(payloads: DataFrame) -> DataFrame:
    """Groups of byte-identical payload texts delivered two or more times.

    The text itself is the grouping key; a 64-bit hash first would risk merging
    distinct texts, so the exact string is shuffled once, map-side combined.
    """
    return (
        payloads.where(F.col("payload").isNotNull())
        .groupBy("payload")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min(F.struct("received_at", "payload_id")).alias("first"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .where(F.col("copies") >= 2)
        .select(
            F.col("first.payload_id").alias("first_payload_id"),
            "copies",
            "first_received",
            "last_received",
        )
    )


def payload_reject_summary(decoded: DataFrame) -> DataFrame:
    """Payload counts per source, UTC receive day and outcome (``accepted`` or the reason)."""
    return (
        decoded.select(
            "source",
            utc_date("received_at").alias("received_day"),
            F.coalesce("reject_reason", F.lit("accepted")).alias("outcome"),
        )
        .groupBy("source", "received_day", "outcome")
        .agg(F.count(F.lit(1)).alias("payloads"))
    )
