"""Tokens of whole texts, encoding each distinct word once per worker.

A tokenizer's work on prose is mostly repetition. Texts are cut at *safe
boundaries*, places that no token can span, and only units not met before are
given to the tokenizer, in one batch. The results are exactly those of encoding
the whole text.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH = 1 << 19  # bytes of text encoded together
KNOWN = 1_500_000  # units remembered by a worker before it starts afresh
_BASE = 0xD1342543DE82EF95
_BYTES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def by_bytes(texts: Iterable[bytes | None], limit: int = BATCH) -> Iterator[list[bytes]]:
    """Consecutive texts in groups of about ``limit`` bytes; null as empty."""
    held: list[bytes] = []
    size = 0
    for text in texts:
        held.append(text or b"")
        size += len(held[-1])
        if size >= limit:
            yield held
            held, size = [], 0
    if held:
        yield held


def unit_starts(data: np.ndarray) -> np.ndarray:
    """Safe boundaries: before each run of ASCII white space that does not follow other white space.

    Byte-level tokenizers attach white space to what follows it, and drop or keep a
    run of it as a whole. After a character that may be white space outside ASCII
    (they begin with C2, E1, E2 or E3) no boundary is set.
    """
    space = _SPACE[data]
    at = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    two, three = data[np.maximum(at - 2, 0)], data[np.maximum(at - 3, 0)]
    return at[(data[at - 1] < 0x80) | ~((two == 0xC2) | ((three >= 0xE1) & (three <= 0xE3)))]


class WordEncoder:
    """Token ids of texts, with the units met so far kept in arrays sorted by hash."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.forget()

    def forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.entry = np.zeros(0, np.int64)  # where in ``first`` and ``count`` a hash's unit stands
        self.first = self.count = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode_units(self, words: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch(words, add_special_tokens=False)]

    def units(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The entry of every unit of the texts, and how many units each text has."""
        if len(self.first) > KNOWN:
            self.forget()
        joined = b"".join(texts)
        data = np.frombuffer(joined, np.uint8)
        last = np.cumsum([len(t) for t in texts])
        if not len(data):
            return np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
        begins = np.zeros(len(data) + 1, bool)
        begins[unit_starts(data)] = True
        begins[np.r_[0, last[:-1]]] = True
        start = np.flatnonzero(begins[:-1])
        size = np.diff(np.r_[start, len(data)])
        power = np.full(int(size.max()), _BASE, np.uint64)
        power[0] = 1
        power = np.multiply.accumulate(power)
        value = _BYTES[data] * power[np.arange(len(data)) - np.repeat(start, size)]
        h = np.add.reduceat(value, start)
        h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        distinct, example, which = np.unique(h ^ (h >> np.uint64(29)), return_index=True, return_inverse=True)
        place = np.searchsorted(self.hashes, distinct)
        known = np.zeros(len(distinct), bool)
        inside = place < len(self.hashes)
        known[inside] = self.hashes[place[inside]] == distinct[inside]
        new = np.flatnonzero(~known)
        if len(new):
            at, n = start[example[new]].tolist(), size[example[new]].tolist()
            words = [joined[i : i + k].decode() for i, k in zip(at, n)]
            ids = self.encode_units(words)
            count = np.fromiter(map(len, ids), np.int64, len(ids))
            entry = len(self.first) + np.arange(len(new))
            self.first = np.r_[self.first, len(self.ids) + np.cumsum(count) - count]
            self.count = np.r_[self.count, count]
            self.ids = np.r_[self.ids, np.fromiter((x for e in ids for x in e), np.uint32, int(count.sum()))]
            self.entry = np.insert(self.entry, place[new], entry)
            self.hashes = np.insert(self.hashes, place[new], distinct[new])
            place = np.searchsorted(self.hashes, distinct)
        ends = np.searchsorted(start, last)
        return self.entry[place][which], np.diff(np.r_[0, ends])

    def lengths(self, texts: Sequence[bytes]) -> np.ndarray:
        """Number of tokens of each text."""
        entry, per_text = self.units(texts)
        total = np.r_[0, np.cumsum(self.count[entry])]
        ends = np.cumsum(per_text)
        return total[ends] - total[ends - per_text]

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Token ids of each text."""
        entry, per_text = self.units(texts)
        count = self.count[entry]
        total = np.r_[0, np.cumsum(count)]
        ids = self.ids[np.repeat(self.first[entry] - total[:-1], count) + np.arange(total[-1])]
        return np.split(ids, total[np.cumsum(per_text)][:-1]) if len(texts) else []


_encoders: dict[str, WordEncoder] = {}


def encoder(definition: str) -> WordEncoder:
    """This worker's encoder for a tokenizer definition, made once."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the cores are shared out by tasks
    name = hashlib.sha256(definition.encode()).hexdigest()
    if name not in _encoders:
        _encoders[name] = WordEncoder(definition)
    return _encoders[name]


def definition(path: str) -> str:
    """The text of a tokenizer's JSON file, read once by the driver and sent along with the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def token_counts(docs: DataFrame, tokenizer_path: str, text_col: str = "text", count_col: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each whole text, begin and end tokens not included.

    ``tokenizer_path`` names a byte-level tokenizer in the JSON form of the
    ``tokenizers`` library. A null text has 0 tokens. An existing column ``count_col`` is replaced.
    """
    tokenizer = definition(tokenizer_path)

    def count(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = encoder(tokenizer)
        for batch in texts:
            counts = [own.lengths(group) for group in by_bytes(t.as_py() for t in batch.cast(pa.binary()))]
            yield pa.array(np.concatenate([np.zeros(0, np.int64), *counts]))

    count.__annotations__ = {"texts": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return docs.withColumn(count_col, F.arrow_udf(count, "bigint")(F.col(text_col)))
