"""Language identification by cross-parsing against labelled text.

For each language, a suffix automaton holds every substring of a sample of its
text. A document is parsed greedily into the longest phrases found in that
sample. The closer the language, the longer its phrases and the fewer it needs;
the count times the logarithm of the sample's length estimates the cross entropy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyrank.llm.stretches import spread
from tallyrank.llm.tokens import by_bytes

SAMPLE = 20_000  # letters and word gaps learned per language, unless said otherwise
STRETCH = 256  # symbols parsed in one go; a phrase ends at the latest there
UNKNOWN = "und"
WIDTH = 64  # columns of the table for the gap and a language's most frequent letters; its other letters have a hash table
_NEW, _RARE = WIDTH - 2, WIDTH - 1  # columns of letters outside the sample, and of those in the hash table
_BREAK = 1 << 30
_POINTS = 0x34000  # code points above these are no letters
_FACTOR = np.int64(-0x61C8864680B583EB)  # spreads keys over a table of transitions


def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.array([chr(c).isalpha() for c in range(_POINTS)])


def _code_points(text: str) -> np.ndarray:
    return np.minimum(np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32), _POINTS - 1)


def _symbols(codes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Symbols of code points, with each run of other characters as one gap (0)."""
    out = table[codes]
    keep = (out != 0) | np.r_[True, out[:-1] != 0]
    return out[keep]


def _sample(parts: list[np.ndarray], room: int) -> np.ndarray:
    """``room`` symbols of several texts, equally many from each, or more where others are short.

    Of a text longer than its share, stretches from all over it are taken.
    """
    taken: list[np.ndarray] = []
    for i, part in enumerate(sorted(parts, key=len)):
        share = room // (len(parts) - i) - 1
        if len(part) > share:
            pieces = max(min(4, share // 100), 1)
            size = max(share // pieces - 1, 0)
            starts = np.linspace(0, len(part) - size, pieces).astype(int)
            part = np.concatenate([np.r_[part[at : at + size], np.zeros(1, part.dtype)] for at in starts])
        taken += [part, np.zeros(1, part.dtype)]
        room -= len(part) + 1
    out = np.concatenate(taken)
    return out[(out != 0) | np.r_[True, out[:-1] != 0]]


def automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the suffix automaton of ``symbols``: for each state, the next one by symbol."""
    moves: list[dict[int, int]] = [{}]
    link, length = [-1], [0]
    last = 0
    for c in symbols:
        new = len(moves)
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[p] + 1 == length[q]:
                link[new] = q
            else:
                clone = len(moves)
                moves.append(dict(moves[q]))
                link.append(link[q])
                length.append(length[p] + 1)
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = clone
                    p = link[p]
                link[q] = link[new] = clone
        last = new
    return moves


class Transitions:
    """A hash table from state and symbol to the next state, for letters that are too many for a column each."""

    def __init__(self, keys: np.ndarray, to: np.ndarray):
        bits = max(int(2 * len(keys)).bit_length(), 1)
        self.shift = np.int64(64 - bits)
        self.mask = np.int64((1 << bits) - 1)
        self.keys = np.full(1 << bits, -1, np.int64)
        self.to = np.full(1 << bits, -1, np.int32)
        slot = self._slots(keys)
        while len(keys):  # those that find their slot taken try the next one
            free = np.flatnonzero(self.keys[slot] < 0)
            self.keys[slot[free]] = keys[free]
            placed = self.keys[slot] == keys
            self.to[slot[placed]] = to[placed]
            keys, to, slot = keys[~placed], to[~placed], (slot[~placed] + 1) & self.mask

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * _FACTOR) >> self.shift) & self.mask

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The next states, -1 where there is none."""
        slot = self._slots(keys)
        met = self.keys[slot]
        out = self.to[slot]
        rest = np.flatnonzero((met != keys) & (met >= 0))
        out[met != keys] = -1
        keys, slot = keys[rest], slot[rest]
        while len(rest):
            slot = (slot + 1) & self.mask
            met = self.keys[slot]
            same = met == keys
            out[rest[same]] = self.to[slot[same]]
            on = ~same & (met >= 0)
            rest, keys, slot = rest[on], keys[on], slot[on]
        return out


class LanguageModel:
    """Suffix automata of several languages, as one table that also restarts a phrase where none goes on.

    Each letter that occurs in a sample is a symbol of its own.
    """

    def __init__(self, samples: dict[str, list[str]], size: int = SAMPLE):
        self.names = sorted(samples)
        codes = {name: [_code_points(text) for text in samples[name]] for name in self.names}
        letters = _letters()
        seen = np.zeros(_POINTS, bool)
        for c in codes.values():
            seen[np.concatenate(c)] = True
        seen &= letters
        self.symbols = int(seen.sum()) + 2
        self.table = np.where(letters, self.symbols - 1, 0).astype(np.int32)  # the last symbol is in no sample
        self.table[seen] = np.arange(1, self.symbols - 1)
        self.column = np.full((len(self.names), self.symbols), _NEW, np.int32)
        tables, self.roots, self.cost = [], [], []
        keys, to = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]
        states = 0
        for column, name in zip(self.column, self.names):
            symbols = _sample([_symbols(c, self.table) for c in codes[name]], size)
            moves = automaton(symbols.tolist())
            count = np.bincount(symbols, minlength=self.symbols)
            count[0] = 0
            order = np.argsort(-count, kind="stable")[: np.count_nonzero(count)]
            column[order] = np.minimum(np.arange(1, len(order) + 1), _NEW)
            column[order[_NEW - 1 :]] = _RARE
            column[0] = 0
            source = np.repeat(np.arange(len(moves)), [len(m) for m in moves])
            symbol = np.array([c for m in moves for c in m], np.int64)
            target = np.array([t for m in moves for t in m.values()], np.int64)
            rare = column[symbol] == _RARE
            keys.append((source[rare] + states) * self.symbols + symbol[rare])
            to.append(((target[rare] + states) * WIDTH).astype(np.int32))
            # The last state follows a letter that the sample lacks: a phrase of its own, so the next one always starts there.
            go = np.full((len(moves) + 1, WIDTH), -1, np.int64)
            go[source[~rare], column[symbol[~rare]]] = target[~rare]
            start = np.where(go[0] < 0, len(moves), go[0])
            go[0] = start
            go = np.where(go < 0, (start + states) * WIDTH + _BREAK, (go + states) * WIDTH)
            tables.append(go.astype(np.int32))
            self.roots.append(states * WIDTH)
            self.cost.append(np.log2(max(len(symbols), 2)))
            states += len(go)
        self.go = np.concatenate(tables).ravel() if tables else np.zeros(0, np.int32)
        self.rare = Transitions(np.concatenate(keys), np.concatenate(to))
        self.has_rare = (self.column == _RARE).any(0)

    def _step(self, state: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """The next state for each language and text, plus ``_BREAK`` where a phrase ends."""
        column = self.column[:, symbols]
        to = self.go[state + column]
        if self.has_rare[symbols].any():
            language, text = np.nonzero(column == _RARE)
            symbol = symbols[text].astype(np.int64)
            found = self.rare.find(state[language, text].astype(np.int64) // WIDTH * self.symbols + symbol)
            ends = found < 0
            root = np.array(self.roots, np.int64)[language[ends]] // WIDTH
            found[ends] = self.rare.find(root * self.symbols + symbol[ends]) + _BREAK
            to[language, text] = found
        return to

    def entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """For each text and language, the bits its phrases take; and the letters and gaps of each text that has letters (else 0)."""
        parts = [_symbols(_code_points(t), self.table) for t in texts]
        size = np.array([len(p) if p.any() else 0 for p in parts])
        stretches = -(-size // STRETCH)
        text = np.repeat(np.arange(len(texts)), stretches)
        grid = np.full((int(stretches.sum()), STRETCH), -1, np.int32)
        row = 0
        for part, n, rows in zip(parts, size.tolist(), stretches.tolist()):
            if n:
                grid[row : row + rows].reshape(-1)[:n] = part
                row += rows
        filled = (grid >= 0).sum(1)
        order = np.argsort(-filled, kind="stable")
        grid, text = np.ascontiguousarray(grid[order].T), text[order]
        running = np.searchsorted(-filled[order], -np.arange(STRETCH), side="left")
        state = np.repeat(np.array(self.roots, np.int32)[:, None], len(text), axis=1)
        phrases = np.ones(state.shape, np.int32)
        for symbols, n in zip(grid, running.tolist()):
            if not n:
                break
            to = self._step(state[:, :n], symbols[:n])
            phrases[:, :n] += to >> 30
            state[:, :n] = to & (_BREAK - 1)
        bits = np.stack([np.bincount(text, p, len(texts)) * c for p, c in zip(phrases, self.cost)], 1)
        return bits, size


def learn_languages(
    labelled: DataFrame, lang_col: str = "lang", text_col: str = "text", docs_per_language: int = 40, sample: int = SAMPLE
) -> LanguageModel:
    """A model from ``docs_per_language`` distinct texts of each language, chosen by their hash.

    At most that many texts per language reach the driver, long ones as stretches from all over them. Of
    these ``sample`` letters and gaps are learned, in equal shares. Rows without language, or whose text has no letter, are left out.
    """
    texts = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}")).select(
        F.col(lang_col).alias("lang"), F.xxhash64(text_col).alias("hash"), F.col(text_col).alias("text")
    )
    by = Window.partitionBy("lang").orderBy("hash")
    chosen = texts.select("lang", "hash").distinct().withColumn("n", F.row_number().over(by)).where(F.col("n") <= docs_per_language)
    rows = (
        texts.join(F.broadcast(chosen), ["lang", "hash"])
        .groupBy("lang", "n")
        .agg(F.min(spread(F.col("text"), 4 * sample, " ")).alias("text"))
        .collect()
    )
    samples: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda r: (r.lang, r.n)):
        samples.setdefault(row.lang, []).append(row.text)
    return LanguageModel(samples, sample)


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with a struct ``language``: ``name``, ``score``, its likelihood against the other languages (0 to 1), and ``breaks``.

    ``breaks`` tells how badly the text fits: how often a phrase ends inside it, for each letter and gap (0 to 1).
    Texts that are null or have no letter get the name ``und``, score 0 and breaks 1, as do all texts
    if nothing was learned. Equal languages: the first by name. An existing column ``language`` is replaced.
    """

    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            names: list[str] = []
            scores: list[float] = []
            breaks: list[float] = []
            for group in by_bytes(t.as_py() for t in batch.cast(pa.binary())):
                if not model.names:
                    names += [UNKNOWN] * len(group)
                    scores += [0.0] * len(group)
                    breaks += [1.0] * len(group)
                    continue
                bits, size = model.entropies([t.decode("utf-8", "replace") for t in group])
                best = bits.argmin(1)
                share = 1 / np.exp2(np.maximum(bits.min(1)[:, None] - bits, -1000)).sum(1)
                names += [model.names[b] if n else UNKNOWN for b, n in zip(best.tolist(), size.tolist())]
                scores += np.where(size > 0, share, 0.0).tolist()
                phrases = bits.min(1) / np.array(model.cost)[best]
                breaks += np.where(size > 0, (phrases - 1) / np.maximum(size, 1), 1.0).tolist()
            yield pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(breaks, pa.float64())], ["name", "score", "breaks"]
            )

    identify.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return docs.withColumn("language", F.arrow_udf(identify, "struct<name: string, score: double, breaks: double>")(F.col(text_col)))
