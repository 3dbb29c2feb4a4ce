"""Word shingles of many texts at once, as 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

_BASE = 0xD1342543DE82EF95
_BYTES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_BREAK = np.zeros(256, bool)
_BREAK[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
BATCH = 1 << 18  # bytes of text handled at once


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(texts: Sequence[bytes], breaks: np.ndarray = _BREAK) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and where each text's words end among them.

    Words are runs of bytes other than ``breaks`` (by default space and 0x09 to 0x0D), with A-Z in lower case.
    """
    data = _LOWER[np.frombuffer(b" ".join(texts) + b" ", np.uint8)]
    gap = breaks[data]
    edge = np.diff(np.r_[True, gap].view(np.int8))
    start, end = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    last = np.cumsum([len(t) + 1 for t in texts])
    if not len(start):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    size = end - start
    power = np.full(int(size.max()), _BASE, np.uint64)
    power[0] = 1
    power = np.multiply.accumulate(power)
    first = np.cumsum(size) - size
    inside = np.flatnonzero(~gap)
    value = _BYTES[data[inside]] * power[np.arange(len(inside)) - np.repeat(first, size)]
    return mixed(np.add.reduceat(value, first)), np.searchsorted(start, last)


def shingle_sets(texts: Sequence[bytes], words: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``words`` words.

    A text with fewer words gives its whole sequence as one shingle; one without
    words gives none.
    """
    hashes, ends = word_hashes(texts)
    runs = np.zeros(max(len(hashes) - words + 1, 0), np.uint64)
    for k in range(words):
        runs = runs * np.uint64(_BASE) + hashes[k : k + len(runs)]
    runs = mixed(runs)
    start = 0
    for end in ends.tolist():
        if end - start >= words:
            found = np.sort(runs[start : end - words + 1])
            yield found[np.r_[True, found[1:] != found[:-1]]]
        elif end > start:
            whole = np.array([end - start], np.uint64)
            for k in range(start, end):
                whole = whole * np.uint64(_BASE) + hashes[k]
            yield mixed(whole)
        else:
            yield np.zeros(0, np.uint64)
        start = end


def in_batches(texts: Sequence[bytes | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts in groups of about ``BATCH`` bytes, with the index of the first; null as empty."""
    held: list[bytes] = []
    first = size = 0
    for i, text in enumerate(texts):
        held.append(text or b"")
        size += len(held[-1])
        if size >= BATCH:
            yield first, held
            held, first, size = [], i + 1, 0
    if held:
        yield first, held
