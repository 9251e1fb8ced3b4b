"""BPE encoding and decoding of whole texts with public tokenizer files.

Texts are cut where no token can span the cut: before white space and between
letters or digits and marks. Arrow finds the distinct pieces of many texts at
once; each is encoded once per worker and remembered. Long texts
are cut into halves of halves that different tasks encode. Their tokens are
then joined pairwise as a tree: around each join a window is encoded again,
and grows until its first tokens equal those on the left and its last tokens
those on the right. The result is the same as encoding the text in one go.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm import text

#: Longest text, in characters, that is encoded in one piece.
PART_CHARS = 1 << 15
#: Tokens that must agree on each side of a join.
AGREE = 8
#: Pieces that a worker remembers, about 170 bytes each.
REMEMBERED = 1_000_000
#: New words that are encoded as one text.
WORDS_AT_ONCE = 1000

#: Kinds of bytes. An apostrophe may share a token with the letters after it; control characters are left alone.
_CONTROL, _SPACE, _WORD, _MARK, _QUOTE, _WIDE = range(6)
_KIND = np.array([_WIDE if b > 127 else _SPACE if b in b"\t\n\v\f\r " else _CONTROL if b < 32 or b == 127 else _WORD if chr(b).isalnum() else _QUOTE if b == 39 else _MARK for b in range(256)], np.uint8)


def _cuts() -> np.ndarray:
    """Whether a text is cut between bytes of two kinds (8 * left + right): 1 always, 2 if the character on the left allows."""
    table = np.zeros((8, 8), np.uint8)
    table[[_WORD, _MARK, _QUOTE], _SPACE] = table[_WORD, [_MARK, _QUOTE]] = table[_MARK, _WORD] = 1
    table[_WIDE, [_SPACE, _MARK, _QUOTE]] = 2
    return table.ravel()


def _endings() -> np.ndarray:
    """The kind of a character that is not ASCII by its last two bytes: white space, a letter, or other."""
    table = np.full((256, 256), _WIDE, np.uint8)
    for c in map(chr, range(0x80, 0x800)):
        # Some capitals end in a combining mark once they are small.
        if c.isalpha() and c.lower().isalpha():
            table[tuple(c.encode())] = _WORD
    for c in filter(str.isspace, map(chr, range(0x80, 0xD800))):
        table[tuple(c.encode()[-2:])] = _SPACE
    return table


_CUTS, _ENDINGS = _cuts(), _endings()


class Codec:
    """A tokenizer file with remembered pieces. Tokens are little-endian, of two bytes where the vocabulary allows."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        size = max(self.tokenizer.get_vocab(with_added_tokens=True).values()) + 1
        self.dtype = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        self.size = size
        special = sorted((t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.special = re.compile(b"|".join(map(re.escape, special)) or b"(?!)")
        #: Whether white space has tokens; if not, it only parts words.
        self.spaces = bool(self.whole(" "))
        #: Tokens that mark a word's edge: its last one if it carries the word's end, else the first, which holds the space.
        marked = (lambda x: x.startswith("\u0120")) if self.spaces else (lambda x: x.endswith(self.tokenizer.model.end_of_word_suffix or "\0"))
        self.edge = np.zeros(size, bool)
        self.edge[[n for x, n in self.tokenizer.get_vocab(with_added_tokens=False).items() if marked(x)]] = True
        #: The tokens of each piece seen; a space before a word belongs to its piece.
        self.known: dict[str, bytes] = {}

    def _packed(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, self.dtype).tobytes() for x in found]

    def whole(self, value: str) -> bytes:
        return self._packed([value])[0]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The tokens of each text."""
        return self.encode_column(pa.array(texts, pa.large_string())).to_pylist()

    def encode_column(self, texts: pa.Array) -> pa.Array:
        """The tokens of each text of a column; null gives none."""
        texts = text.as_text(texts)
        if not len(texts):
            return pa.array([], pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data, low, found = np.frombuffer(texts.buffers()[2] or b"", np.uint8), 0, []
        while low < len(texts):
            high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + text.BLOCK_BYTES, "right")) - 1)
            found.append(self._block(data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]))
            low = high
        return pa.concat_arrays(found)

    def _block(self, data: np.ndarray, begin: np.ndarray) -> pa.Array:
        """The tokens of the texts that begin at ``begin`` in ``data``, with each distinct piece looked up once."""
        if not self.spaces:
            data = np.where(_KIND[data] == _SPACE, np.uint8(32), data)
        start = self._pieces(data, begin)
        pieces = pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(np.append(start, len(data))), pa.py_buffer(data)).dictionary_encode()
        # By way of numpy, Arrow makes strings several times faster.
        tokens = self._look_up(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())
        tokens = pa.array(tokens, pa.large_binary()).take(pieces.indices)
        ends = np.frombuffer(tokens.buffers()[1] or bytes(8), np.int64)[np.searchsorted(start, begin)]
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(begin) - 1, [None, pa.py_buffer(ends), tokens.buffers()[2]])

    def _pieces(self, data: np.ndarray, begin: np.ndarray) -> np.ndarray:
        """Where the pieces of the texts start."""
        kind, cut, first = _KIND[data], np.zeros(len(data) + 1, bool), np.zeros(len(data) + 1, bool)
        first[begin] = True
        found = _CUTS[8 * kind[:-1] + kind[1:]]
        cut[1 : len(data)] = found == 1
        at = np.flatnonzero(found == 2) + 1
        ending = _ENDINGS[data[at - 2], data[at - 1]]
        cut[at] = np.where(kind[at] == _SPACE, ending != _SPACE, ending == _WORD)
        for special in self.special.finditer(data.data):
            low, high = special.span()
            if not first[low + 1 : high].any():
                cut[low + 1 : high], cut[[low, high]] = False, True
        return np.flatnonzero((cut | first)[:-1])

    def _look_up(self, pieces: list[str]) -> list[bytes]:
        """The tokens of distinct pieces; those not seen before are encoded."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        found = list(map(self.known.get, pieces))
        words, others = [], []
        for n in [n for n, tokens in enumerate(found) if tokens is None]:
            word = pieces[n].removeprefix(" ")
            if word.isalpha() and not (self.spaces and word == pieces[n]):
                words.append((n, word))
            else:
                others.append((n, pieces[n]))
        for some, size, encode in ((words, WORDS_AT_ONCE, self._words), (others, 10_000, self._packed)):
            for at in range(0, len(some), size):
                places, texts = zip(*some[at : at + size])
                for n, tokens in zip(places, encode(list(texts)), strict=True):
                    found[n] = self.known[pieces[n]] = tokens
        return found

    def _words(self, words: list[str]) -> list[bytes]:
        """The tokens of words of letters, each after a space: encoded as one text and parted at the words' edges."""
        tokens = self.whole(" " + " ".join(words))
        edges = np.flatnonzero(self.edge[self.ids(tokens)]) + (not self.spaces)
        if len(edges) != len(words):
            # Some letter is none to the tokenizer, so a word has several parts with edges.
            return self._packed([" " + x for x in words])
        ends = (self.dtype.itemsize * (np.append(edges, len(tokens)) if self.spaces else np.append(0, edges))).tolist()
        return [tokens[a:b] for a, b in zip(ends, ends[1:])]

    def ids(self, tokens: bytes) -> np.ndarray:
        return np.frombuffer(tokens, self.dtype)

    @cached_property
    def numerals(self) -> list[str]:
        return [str(n) for n in range(self.size)]

    @cached_property
    def bytes_of(self) -> list[bytes]:
        """The bytes of each token of a byte-level vocabulary."""
        # Printable bytes stand for themselves, the others for the code points from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = (b for b in range(256) if b not in plain)
        signs = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}
        table = [b""] * self.size
        for token, number in self.tokenizer.get_vocab(with_added_tokens=True).items():
            table[number] = bytes(signs[c] for c in token) if all(c in signs for c in token) else token.encode()
        return table

    def decode(self, tokens: bytes) -> str:
        """The text of byte-level tokens; bytes that are no UTF-8 give replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, self.ids(tokens).tolist())).decode("utf-8", "replace")

    def join(self, left: bytes, right: bytes, reach: int = 4 * AGREE) -> bytes:
        """The tokens of two neighbouring parts of a text as if encoded together."""
        one, two, table = self.ids(left).tolist(), self.ids(right).tolist(), self.bytes_of
        inside = lambda token: table[token][:1] and 0x80 <= table[token][0] < 0xC0
        while True:
            a, b = max(0, len(one) - reach), min(len(two), reach)
            while a and inside(one[a]):
                a -= 1
            while b < len(two) and inside(two[b]):
                b += 1
            window = b"".join(map(table.__getitem__, one[a:] + two[:b])).decode("utf-8", "replace")
            new = self.ids(self.whole(window)).tolist()
            left_agrees = a == 0 or (len(one) - a >= AGREE and new[:AGREE] == one[a : a + AGREE])
            right_agrees = b == len(two) or (b >= AGREE and new[-AGREE:] == two[b - AGREE : b])
            if left_agrees and right_agrees:
                return np.array(one[:a] + new + two[b:], self.dtype).tobytes()
            reach *= 2

    def join_all(self, parts: list[bytes]) -> bytes:
        """Neighbours are joined, then neighbouring pairs, and so on."""
        while len(parts) > 1:
            pairs = [self.join(*parts[i : i + 2]) for i in range(0, len(parts) - 1, 2)]
            parts = pairs + parts[len(parts) - len(parts) % 2 :]
        return parts[0] if parts else b""


@lru_cache(4)
def codec(path: str) -> Codec:
    """The tokenizer of a file, loaded once in each worker."""
    # Tasks already share out the cores; threads within a task only add to the work.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Codec(path)


def halves(value: str, most: int) -> list[str]:
    """The text cut in halves again and again, until no part is longer than ``most``."""
    if len(value) <= most:
        return [value]
    middle = len(value) // 2
    return halves(value[:middle], most) + halves(value[middle:], most)


def tokens(column: str | Column, path: str) -> Column:
    """The tokens of each text as little-endian numbers (see ``Codec``); null gives none."""

    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        return codec(path).encode_column(texts).cast(pa.binary())

    return encoded(column)


def decoded(column: str | Column, path: str) -> Column:
    """The text of each row of tokens."""

    @F.arrow_udf("string")
    def texts(rows: pa.Array) -> pa.Array:
        return pa.array([codec(path).decode(x or b"") for x in rows.to_pylist()], pa.string())

    return texts(column)


def encode(
    docs: DataFrame,
    path: str,
    text_col: str = "text",
    name: str = "tokens",
    part_chars: int = PART_CHARS,
    finish: Callable[[Column], Column] = lambda tokens: tokens,
) -> DataFrame:
    """``docs`` with a column ``name`` of tokens; a column of that name is replaced.

    Texts of over ``part_chars`` characters are encoded in parts by different
    tasks, each distinct text once. Null is encoded as the empty text.
    ``finish`` may turn the tokens into something else, such as ``digests``;
    an Arrow function then runs in the worker that encodes.
    """
    others = [F.col(f"row.`{c}`").alias(c) for c in docs.columns if c != name]
    value, key = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")), "key"
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), value.alias("text"))
    short = rows.where(F.char_length("text") <= part_chars).select(*others, finish(tokens("text", path)).alias(name))
    rows = rows.where(F.char_length("text") > part_chars).withColumn(key, F.sha2("text", 256))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, t in zip(batch.column(0), batch.column(1), strict=True):
                parts = halves(t.as_py(), part_chars)
                yield pa.RecordBatch.from_arrays([pa.array([k.as_py()] * len(parts)), pa.array(range(len(parts)), pa.int32()), pa.array(parts)], names=["key", "part", "text"])

    @F.arrow_udf("binary")
    def joined(parts: pa.Array) -> pa.Array:
        return pa.array([codec(path).join_all(x) for x in parts.to_pylist()], pa.binary())

    parts = rows.groupBy(key).agg(F.any_value("text").alias("text")).mapInArrow(cut, "key string, part int, text string")
    parts = parts.repartition(key, "part").select(key, F.struct("part", tokens("text", path).alias("tokens")).alias("part"))
    whole = parts.groupBy(key).agg(F.array_sort(F.collect_list("part"))["tokens"].alias("parts"))
    whole = whole.select(key, finish(joined("parts")).alias("found"))
    long = rows.drop("text").join(whole, key).select(*others, F.col("found").alias(name))
    return short.unionByName(long)


def digests(column: str | Column, path: str) -> Column:
    """What a row of tokens holds, as a struct; null counts as no tokens.

    ``n_tokens`` is their number, ``ids_sha256`` the SHA-256 of their numbers in
    decimal, joined by commas, and ``decoded_sha256`` that of the decoded text,
    both in lower-case hex.
    """

    @F.arrow_udf("struct<n_tokens bigint, ids_sha256 string, decoded_sha256 string>")
    def digested(rows: pa.Array) -> pa.Array:
        own, found = codec(path), []
        for row in rows:
            tokens = row.as_py() or b""
            ids = own.ids(tokens).tolist()
            listed = ",".join(map(own.numerals.__getitem__, ids)).encode()
            found.append((len(ids), sha256(listed).hexdigest(), sha256(own.decode(tokens).encode()).hexdigest()))
        n, listed, texts = zip(*found) if found else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(n, pa.int64()), pa.array(listed, pa.string()), pa.array(texts, pa.string())],
            names=["n_tokens", "ids_sha256", "decoded_sha256"],
        )

    return digested(column)
