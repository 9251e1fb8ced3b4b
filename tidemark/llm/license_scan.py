"""License notices in whole texts: fixed phrases, and text blocks that contain a license template.

Blocks are lines and paragraphs (runs of lines up to a blank one). A block of
any length matches a template when a stretch of it, at most ``LONGEST`` times
as long as the template, holds at least ``CONTAINMENT`` of the template's
distinct words. So a notice is found inside a long line as well, while words
scattered over a long text are not taken for one. Matches are found as
an exact set-similarity join: the templates' words are ordered by how often
they occur in all texts, rarest first. A block with enough of a template's
words must hold one of the first few (prefix filter), must have enough words
(length filter), and enough words must be left after the first shared one
(positional filter). Only what passes is counted in full, over all stretches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm import text

CONTAINMENT = 0.8
LONGEST = 4

#: Phrases whose words must stand consecutively, and the label of each.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Opening words of well-known public license notices, by label.
TEMPLATES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
    "apache-2.0 ": "Licensed under the Apache License, Version 2.0.",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "cc-by-nc": "Licensed under CC BY-NC 4.0.",
    "cc-by-sa": "Licensed under CC BY-SA 4.0.",
    "gpl-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-3.0 ": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "mit ": "Released under the MIT License.",
}

FOUND = (
    "n_words bigint, phrases array<struct<label:string,word:bigint>>, "
    "blocks array<struct<label:string,start:bigint,end:bigint,containment:double>>"
)


class Templates:
    """The templates' words in the order of their frequency, with each template's prefix."""

    def __init__(self, templates: dict[str, str], counts: dict[int, int], containment: float):
        sets = [np.unique(next(text.blocks(pa.array([t]), text.ALNUM)).keys()) for t in templates.values()]
        every = np.unique(np.concatenate(sets))
        order = np.argsort([counts.get(int(k), 0) for k in every.view(np.int64)], kind="stable")
        self.keys, rank = every, np.empty(len(every), np.int64)
        rank[order] = np.arange(len(every))
        self.rank = rank
        self.labels = [name.strip() for name in templates]
        self.size = np.array([len(s) for s in sets])
        self.need = np.array([math.ceil(containment * n - 1e-9) for n in self.size])
        self.member = np.zeros((len(sets), len(every)), bool)
        #: Place of each word in a template's own order, and whether it belongs to the prefix.
        self.place = np.zeros((len(sets), len(every)), np.int64)
        for t, words in enumerate(sets):
            own = np.sort(rank[np.searchsorted(every, words)])
            self.member[t, own] = True
            self.place[t, own] = np.arange(len(own))
        self.prefix = self.member & (self.place <= (self.size - self.need)[:, None])

    def ranks(self, keys: np.ndarray) -> np.ndarray:
        """The order number of each word, or -1."""
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.rank[at], -1)

    def matches(self, ranks: np.ndarray, start: np.ndarray, end: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """``(block, template, containment)`` of blocks of words ``start`` to ``end``; containment is that of the best stretch."""
        where = np.flatnonzero(ranks >= 0)
        low, high = np.searchsorted(where, start), np.searchsorted(where, end)
        block = np.repeat(np.arange(len(start)), high - low)
        inside = np.arange(len(block)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + np.repeat(low, high - low)
        sets = np.unique(block * len(self.keys) + ranks[where[inside]])
        block, word = np.divmod(sets, len(self.keys))
        first, size = np.searchsorted(block, np.arange(len(start))), np.bincount(block, minlength=len(start))
        for t in range(len(self.size)):
            at = np.flatnonzero(self.prefix[t, word])
            at = at[np.unique(block[at], return_index=True)[1]]
            own = block[at]
            left = np.minimum(self.size[t] - self.place[t, word[at]], size[own] - (at - first[own]))
            keep = (size[own] >= self.need[t]) & (left >= self.need[t])
            for b in own[keep].tolist():
                if self.member[t, word[first[b] : first[b] + size[b]]].sum() < self.need[t]:
                    continue
                at = where[low[b] : high[b]]
                at = at[self.member[t, ranks[at]]]
                shared = _most_distinct(at, ranks[at], LONGEST * int(self.size[t]))
                if shared >= self.need[t]:
                    yield b, t, shared / int(self.size[t])


def _most_distinct(at: np.ndarray, word: np.ndarray, width: int) -> int:
    """The most distinct words that any ``width`` consecutive places hold; ``at`` is the rising place of each word."""
    order = np.argsort(word, kind="stable")
    again = np.flatnonzero(word[order[1:]] == word[order[:-1]]) + 1
    # A stretch counts a word where it first holds it: it starts after the word's last place before that.
    since = at - width + 1
    since[order[again]] = np.maximum(since[order[again]], at[order[again - 1]] + 1)
    # Of the words that a stretch starting at a word's place could count, those before it are gone.
    return int((np.searchsorted(np.sort(since), at, "right") - np.arange(len(at))).max())


def _blocks(part: text.Words) -> tuple[np.ndarray, np.ndarray]:
    """Word ranges of all lines and paragraphs with a word; a paragraph of one line counts once."""
    feeds = np.flatnonzero(part.data[: part.begin[-1]] == 10)
    line = np.searchsorted(part.start, np.append(feeds, part.begin[-1]))
    row_end = np.isin(feeds, part.begin[1:] - 1)
    blank = np.diff(np.append(0, line[:-1])) == 0
    stops = line[:-1][row_end | blank]
    lines = np.unique(np.append(0, line))
    paragraphs = np.unique(np.append(0, stops))
    both = np.unique(np.concatenate([np.stack([x[:-1], x[1:]], axis=1) for x in (lines, paragraphs)]), axis=0)
    return both[:, 0], both[:, 1]


def template_word_counts(docs: DataFrame, text_col: str, templates: dict[str, str]) -> dict[int, int]:
    """How often each template word occurs in all texts; at most one number per template word comes back."""
    known = np.unique(np.concatenate([next(text.blocks(pa.array([t]), text.ALNUM)).keys() for t in templates.values()]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known), np.int64)
        for batch in batches:
            for part in text.blocks(batch.column(0), text.ALNUM):
                keys = part.keys()
                at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
                total += np.bincount(at[known[at] == keys], minlength=len(known))
        yield pa.RecordBatch.from_arrays([pa.array(known.view(np.int64)), pa.array(total)], names=["word", "n"])

    counts = docs.select(F.col(text_col).cast("string")).mapInArrow(count, "word bigint, n bigint")
    return {r.word: r.n for r in counts.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def scan(
    column: str | Column,
    counts: dict[int, int],
    templates: dict[str, str] = TEMPLATES,
    phrases: dict[str, str] = PHRASES,
    containment: float = CONTAINMENT,
) -> Column:
    """Per text a struct of ``n_words``, ``phrases`` and ``blocks``.

    ``phrases`` has each place of a phrase with the number of its first word;
    ``blocks`` each matching block once per label with its word range. Null
    and texts without words have none.
    """
    known = Templates(templates, counts, containment)
    asked = [(text.phrase_keys(p), label) for p, label in phrases.items()]

    @F.arrow_udf(FOUND)
    def scanned(texts: pa.Array) -> pa.Array:
        sizes = np.zeros(len(texts), np.int64)
        places: list[list] = [[] for _ in range(len(texts))]
        blocks: list[list] = [[] for _ in range(len(texts))]
        for part in text.blocks(texts, text.ALNUM):
            sizes[part.low : part.high] = np.diff(part.first)
            keys = part.keys()
            row_of = lambda word, part=part: int(np.searchsorted(part.first, word, "right")) - 1
            for words, label in asked:
                at = np.flatnonzero(keys == words[0])
                for n in range(1, len(words)):
                    at = at[at + n < len(keys)]
                    at = at[keys[at + n] == words[n]]
                for word in at.tolist():
                    if (row := row_of(word)) == row_of(word + len(words) - 1):
                        places[part.low + row].append({"label": label, "word": word - int(part.first[row])})
            start, end = _blocks(part)
            for b, t, share in known.matches(known.ranks(keys), start, end):
                row = row_of(start[b])
                low = int(part.first[row])
                blocks[part.low + row].append(
                    {"label": known.labels[t], "start": int(start[b]) - low, "end": int(end[b]) - low, "containment": share}
                )
        kinds = [pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))]
        kinds += [pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("containment", pa.float64())]))]
        columns = [pa.array(sizes), pa.array(places, kinds[0]), pa.array(blocks, kinds[1])]
        return pa.StructArray.from_arrays(columns, ["n_words", "phrases", "blocks"])

    return scanned(column)
