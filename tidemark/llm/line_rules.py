"""Line-first text cleaning with DataFrame functions only.

Each line is judged by itself: too much markup or shouting punctuation, the
look of a navigation bar, or a boilerplate phrase. Lines that fail are taken
out, and a document that loses too large a part of its words is rejected. A
few whole-text measures come first and reject texts that are too short or
mostly repeat themselves.

Everything is done within a row, so there is no shuffle and no key to be hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space that parts words, as trimmed characters and as a pattern.
SPACE = " \t\n\x0b\f\r"
SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"

MIN_WORDS = 50
#: Percent of words in repeated three-word windows beyond which a text fails.
MAX_REPEATED = 50
#: Share of a document's words that its failing lines may hold.
MAX_LOST = 0.5

#: Characters of markup and shouting per word beyond which a line fails.
MAX_MARKS = 0.5
MARKS = r"[#*$%&|<>!{}\[\]\\^~=_]"
#: A bar or arrow between words, and how many of them make a line a navigation bar.
NAVIGATION = r"\s(?:[|>»›•·]|::)\s"
MIN_BARS = 3
BOILERPLATE = (
    r"(?i)\b(?:accept (?:all )?cookies|cookie policy|privacy policy|terms of (?:use|service)|enable javascript"
    r"|all rights reserved|click here to|sign up for our|subscribe to our|skip to (?:main )?content|lorem ipsum)\b"
)


def _words(column: Column) -> Column:
    inner = F.btrim(column, F.lit(SPACE))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, SPACES))


def _n_words(column: Column) -> Column:
    return F.size(_words(column)).cast("bigint")


def _count_of(column: Column, pattern: str) -> Column:
    """How often ``pattern`` occurs."""
    return (F.size(F.split(column, pattern)) - 1).cast("bigint")


def line_fails(line: Column, max_marks: float = MAX_MARKS) -> Column:
    """Whether a line is markup, navigation or boilerplate; lines without words never are."""
    marks = _count_of(line, MARKS)
    return (
        ((marks > 0) & (marks > max_marks * _n_words(line))) | (_count_of(line, NAVIGATION) >= MIN_BARS) | line.rlike(BOILERPLATE)
    )


def _repeat_words(words: Column, grams: Column, ordered: Column) -> Column:
    """Words in three-word windows found twice or more; ``ordered`` has (hash, place) of each window in order."""

    def twice(x: Column, i: Column) -> Column:
        return (F.get(ordered, i - 1)["gram"] == x["gram"]) | (F.get(ordered, i + 1)["gram"] == x["gram"])

    places = F.array_sort(F.transform(F.filter(ordered, lambda x, i: F.coalesce(twice(x, i), F.lit(False))), lambda x: x["place"]))
    start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("reach"))
    done = F.aggregate(
        places,
        start,
        lambda d, p: F.struct((d["words"] + 3 - F.greatest(F.lit(0), d["reach"] - p)).alias("words"), (p + 3).alias("reach")),
        lambda d: d["words"],
    )
    return F.when(ordered.isNull(), F.lit(0)).otherwise(done).cast("bigint")


def judged(docs: DataFrame, text_col: str = "text", max_lost: float = MAX_LOST) -> DataFrame:
    """``docs`` as the struct ``row``, with the measures of each text, ``cleaned`` and ``kept``.

    ``cleaned`` is the text without its failing lines. Null is treated as a
    text without words, which is rejected. Three-word windows are compared by
    64-bit hashes.
    """
    whole = F.coalesce(F.col(f"row.`{text_col}`").cast("string"), F.lit(""))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    rows = rows.select("row", whole.alias("text"))
    rows = rows.select("row", "text", _words(F.col("text")).alias("words"), F.split("text", "\n").alias("lines"))
    rows = rows.select(
        "*",
        F.transform("lines", lambda x: F.struct(x.alias("line"), line_fails(x).alias("fails"))).alias("told"),
        F.filter("lines", lambda x: F.btrim(x, F.lit(SPACE)) != "").alias("full_lines"),
        F.when(
            F.size("words") > 3,
            F.slice(F.transform("words", lambda x, i: F.xxhash64(x, F.get("words", i + 1), F.get("words", i + 2))), F.lit(1), F.size("words") - 2),
        ).alias("grams"),
    )
    rows = rows.select(
        "row",
        "words",
        "grams",
        "told",
        "full_lines",
        F.size("words").cast("bigint").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        _count_of(F.col("text"), SYMBOLS).alias("n_symbols"),
        F.when(
            F.size(F.array_distinct("grams")) < F.size("grams"),
            F.array_sort(F.transform("grams", lambda x, i: F.struct(x.alias("gram"), i.alias("place")))),
        ).alias("ordered"),
    )
    rows = rows.select(
        "*",
        (F.size("full_lines") - F.size(F.array_distinct("full_lines"))).cast("bigint").alias("n_dup_lines"),
        _repeat_words(F.col("words"), F.col("grams"), F.col("ordered")).alias("n_repeat_words"),
        F.aggregate(F.filter("told", lambda x: x["fails"]), F.lit(0).cast("bigint"), lambda n, x: n + _n_words(x["line"])).alias("n_lost"),
        F.array_join(F.transform(F.filter("told", lambda x: ~x["fails"]), lambda x: x["line"]), "\n").alias("cleaned"),
    )
    rows = rows.select(
        "*",
        ((F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))).alias("base_failed"),
    )
    return rows.select(
        "row",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "n_lost",
        "base_failed",
        (~F.col("base_failed") & (F.col("n_lost") <= max_lost * F.col("n_words"))).alias("kept"),
        "cleaned",
    )


def clean(docs: DataFrame, text_col: str = "text", chars_col: str = "n_chars") -> DataFrame:
    """The documents that are kept, without their failing lines; a column ``chars_col`` follows the text."""
    new = {text_col: F.col("cleaned").alias(text_col), chars_col: F.char_length("cleaned").cast("bigint").alias(chars_col)}
    whole = F.struct(*[new.get(c, F.col(f"row.`{c}`").alias(c)) for c in docs.columns])
    # A plain filter would be moved below the steps above and repeat them all inside itself.
    return judged(docs, text_col).select(F.inline(F.when(F.col("kept"), F.array(whole))))
