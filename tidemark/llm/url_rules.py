"""URLs allowed or blocked by listed rules, and by rules mined from the URLs that those decide.

Listed rules name a host, with all its subdomains, and the beginning of a
path. URLs that one of them decides serve as labels: frequent combinations of
URL tokens are mined from them with FP-growth, and combinations that imply a
verdict with enough support and confidence become rules for the other URLs.
"""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.9

#: Host and path beginning, with the verdict of each.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _LOWER), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def listed_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def tokens(url: Column, host: Column, path: Column) -> Column:
    """Distinct tokens: host labels and endings, path parts, file ending and query keys, digits as 0."""
    digits = lambda c: F.regexp_replace(c, "[0-9]+", "0")
    labels = F.split(digits(host), "[.]")
    tagged = lambda tag, items: F.transform(F.filter(items, lambda x: x != ""), lambda x: F.concat(F.lit(tag), x))
    keys = F.regexp_extract_all(F.coalesce(url, F.lit("")), F.lit(r"[?&]([^=&#]+)="), F.lit(1))
    return F.array_distinct(
        F.concat(
            tagged("host:", labels),
            tagged("site:", F.array(F.substring_index(digits(host), ".", -2))),
            tagged("path:", F.split(digits(path), "/")),
            tagged("key:", keys),
        )
    )


def mine(
    baskets: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE
) -> list[tuple[list[str], str, float, float]]:
    """Rules ``(tokens, verdict, confidence, support)`` from the columns ``tokens`` and ``verdict``.

    A rule is left out if fewer of its tokens imply the same verdict at least
    as surely. The number of rules is bounded by the support: a URL of k
    tokens adds to at most 2^k combinations, and each needs its share of all.
    """
    marked = baskets.select(F.array_append("tokens", F.concat(F.lit("="), "verdict")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(marked)
    found = model.associationRules.where(F.col("consequent")[0].startswith("=") & ~F.exists("antecedent", lambda x: x.startswith("=")))
    rules: list[tuple[list[str], str, float, float]] = []
    by_size = sorted(found.collect(), key=lambda r: (len(r.antecedent), -r.confidence, sorted(r.antecedent)))
    shorter: dict[str, list[tuple[frozenset, float]]] = defaultdict(list)
    for r in by_size:
        own, verdict = frozenset(r.antecedent), r.consequent[0][1:]
        if not any(s <= own and c >= r.confidence for s, c in shorter[verdict]):
            shorter[verdict].append((own, r.confidence))
            rules.append((sorted(own), verdict, r.confidence, r.support))
    return rules


def mined_verdict(column: str | Column, rules: list[tuple[list[str], str, float, float]]) -> Column:
    """The verdict of the surest mined rule whose tokens all occur, or null.

    Ties go to the greater support, then to the first in the order of tokens.
    """
    ranked = sorted(rules, key=lambda r: (-r[2], -r[3], r[0]))
    index: dict[str, list[int]] = defaultdict(list)
    for n, rule in enumerate(ranked):
        for token in rule[0]:
            index[token].append(n)

    @F.arrow_udf("string")
    def verdicts(rows: pa.Array) -> pa.Array:
        out = []
        for row in rows.to_pylist():
            seen: dict[int, int] = defaultdict(int)
            for token in row or ():
                for n in index.get(token, ()):
                    seen[n] += 1
            full = [n for n, k in seen.items() if k == len(ranked[n][0])]
            out.append(ranked[min(full)][1] if full else None)
        return pa.array(out, pa.string())

    return verdicts(column)


def judge(
    pages: DataFrame,
    rules: dict[str, str] = RULES,
    url_col: str = "url",
    id_col: str = "page_id",
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Id, ``host``, ``path``, ``rule`` and ``verdict`` of each page.

    A listed rule decides where one fits; else a mined rule does; else the
    page is allowed. Null and texts without ``://`` have an empty host and
    path and are allowed.
    """
    url = F.col(url_col)
    rows = pages.select(F.col(id_col), host(url).alias("host"), path(url).alias("path"), url.cast("string").alias("url"))
    rows = rows.withColumn("rule", listed_rule(F.col("host"), F.col("path"), rules))
    verdict = F.lit(None).cast("string")
    for rule, says in rules.items():
        verdict = F.when(F.col("rule") == rule, F.lit(says)).otherwise(verdict)
    rows = rows.select("*", tokens(F.col("url"), F.col("host"), F.col("path")).alias("tokens"), verdict.alias("listed"))
    mined = mine(rows.where("listed is not null").select("tokens", F.col("listed").alias("verdict")), min_support, min_confidence)
    other = mined_verdict("tokens", mined)
    return rows.select(id_col, "host", "path", "rule", F.coalesce("listed", other, F.lit("allow")).alias("verdict"))
