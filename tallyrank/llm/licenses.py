"""Licence notices in documents, found by MinHash over overlapping windows of text.

Windows whose least hashes agree with those of a template retrieve it; the words around
the window then decide, by the exact share of the template's word shingles they contain.
Short notices, such as "released under the MIT License", are looked up as whole phrases.
Where notices overlap, the one with most words in the text counts.

``licenses.json`` holds licence texts and standard headers, each with phrases of which one
must occur if other licences or versions read alike, and the names that short notices use.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.llm.shingles import in_batches, mixed, word_hashes

WORDS = 5
SHORT = 12  # texts of up to this many words must occur whole; part of one may name another licence or version
LONG = 32  # shingles in the windows for longer texts, which overlap by three quarters
STEP = LONG // 4
# One hash to a band. Half a template inside a window of LONG shingles is retrieved with a probability of
# at least 1 - (1 - 1/7)^BANDS, which is 0.999.
BANDS = 48
_BREAK = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])


def _runs(hashes: np.ndarray, words: int) -> np.ndarray:
    out = np.zeros(max(len(hashes) - words + 1, 0), np.uint64)
    for k in range(words):
        out = mixed(out + hashes[k : k + len(out)])
    return out


def _least(runs: np.ndarray, band: int, step: int = STEP) -> np.ndarray:
    """Least hashes of the windows of ``LONG`` shingles that start at every ``step``-th one, the last ones cut short."""
    h = np.minimum.reduceat(mixed(runs ^ np.uint64(band * 0x9E3779B97F4A7C15 & (2**64 - 1))), np.arange(0, len(runs), step))
    out = h.copy()
    for k in range(1, LONG // step):
        np.minimum(out[:-k], h[k:], out=out[:-k])
    return out


def _words(text: str) -> np.ndarray:
    return word_hashes([text.encode()], _BREAK)[0]


def _known() -> tuple[list[tuple[str, str, list[str]]], list[tuple[str, str]], list[str]]:
    """Texts with the phrases that tell them apart, short notices, and verbs that may stand before these."""
    data = json.loads(files(__package__).joinpath("licenses.json").read_text("utf-8"))
    short = [(name, phrase) for name, phrases in data["phrases"].items() for phrase in phrases]
    for kind in ("names", "identifiers"):
        short += [(f"{name}-line", f"{lead} {own}") for name, every in data[kind].items() for own in every for lead in data[f"before {kind}"]]
    return [(t["name"], t["text"], t.get("needs", [])) for t in data["texts"]], short, data["verbs"]


_TEXTS, _SHORT, _VERBS = _known()
TEMPLATES = {name: text for name, text, *_ in reversed([*_TEXTS, *_SHORT])}  # one wording of each notice


class Templates:
    def __init__(self, texts: Iterable[tuple[str, str, list[str]]], short: Iterable[tuple[str, str]], verbs: Iterable[str], share: float):
        self.share = share
        self.verbs = _words(" ".join(verbs))
        self.texts: list[tuple[str, np.ndarray, int, list[tuple[int, np.uint64]]]] = []
        phrases = [(name, _words(text)) for name, text in short]
        least, owner = [np.zeros((BANDS, 0), np.uint64)], [np.zeros(0, np.int64)]
        for name, text, needs in texts:
            words = _words(text)
            if len(words) <= SHORT:
                phrases.append((name, words))
                continue
            runs = _runs(words, WORDS)
            pieces = np.stack([_least(runs, band, LONG) for band in range(BANDS)])
            least.append(pieces)
            owner.append(np.full(pieces.shape[1], len(self.texts)))
            self.texts.append((name, np.unique(runs), len(runs), [(len(w), _runs(w, len(w))[0]) for w in map(_words, needs)]))
        least = np.concatenate(least, 1)
        self.owner = np.concatenate(owner)[np.argsort(least, 1)]
        self.least = np.sort(least, 1)
        self.phrases: dict[int, dict[int, str]] = {}
        for name, words in phrases:
            if not len(words):
                raise ValueError(f"template {name} has no words")
            self.phrases.setdefault(len(words), {}).setdefault(int(_runs(words, len(words))[0]), name)
        self.first = np.unique(np.array([words[0] for _, words in phrases], np.uint64))

    def _whole(self, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, str, float, int, np.ndarray]]:
        """Short notices: text, name, 1, and the numbers of the words they take."""
        at = np.flatnonzero(np.isin(hashes, self.first))
        text = np.searchsorted(ends, at, "right")
        run = np.zeros(len(at), np.uint64)
        for k in range(1, max(self.phrases, default=0) + 1):
            inside = at + k <= ends[text]
            at, text, run = at[inside], text[inside], run[inside]
            run = mixed(run + hashes[at + k - 1])
            known = self.phrases.get(k, {})
            for i in np.flatnonzero(np.isin(run, np.fromiter(known, np.uint64, len(known)))).tolist():
                low = int(at[i])
                low -= low > starts[text[i]] and hashes[low - 1] in self.verbs
                yield int(text[i]), known[int(run[i])], 1.0, k, np.arange(low, at[i] + k)

    def _parts(self, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, str, float, int, np.ndarray]]:
        """Longer notices: text, name, share of the shingles found, how many these are, and the numbers of the words they take."""
        runs = _runs(hashes, WORDS)
        if not len(runs) or not self.texts:
            return
        met = set()
        for band, (least, owner) in enumerate(zip(self.least, self.owner)):
            windows = _least(runs, band)
            place = np.searchsorted(least, windows)
            place[place == len(least)] = 0
            for at in np.flatnonzero(least[place] == windows).tolist():
                met.update((own, at * STEP) for own in owner[place[at] : np.searchsorted(least, windows[at], "right")].tolist())
        done: dict[tuple[int, int], int] = {}
        for own, at in sorted(met):
            name, distinct, size, needs = self.texts[own]
            # A window may begin in one text and match in the next.
            for text in range(int(np.searchsorted(ends, at, "right")), int(np.searchsorted(starts, at + LONG, "left"))):
                last = int(ends[text]) - WORDS + 1
                if last - starts[text] < self.share * len(distinct) or at < done.get((own, text), 0):
                    continue
                done[own, text] = at + size // 8  # the words looked at reach far enough for windows up to there
                low = max(at - size, int(starts[text]))
                near = runs[low : max(min(at + LONG + size + size // 8, last), low)]
                inside = np.flatnonzero(np.isin(near, distinct))
                count = len(np.unique(near[inside]))
                if count < self.share * len(distinct):
                    continue
                words = hashes[low + inside[0] : low + inside[-1] + WORDS]
                if not needs or any((_runs(words, k) == phrase).any() for k, phrase in needs):
                    yield text, name, count / len(distinct), count + WORDS - 1, np.unique(low + inside[:, None] + np.arange(WORDS))

    def find(self, texts: list[bytes]) -> Iterator[tuple[int, str, float, int]]:
        """Text, notice, share of its shingles found and number of the word where the best match starts."""
        hashes, ends = word_hashes(texts, _BREAK)
        starts = np.r_[0, ends[:-1]]
        taken = np.zeros(len(hashes), bool)
        best: dict[tuple[int, str], tuple[float, int]] = {}
        found = [*self._parts(hashes, starts, ends), *self._whole(hashes, starts, ends)]
        for text, name, share, _, words in sorted(found, key=lambda f: (-f[3], -f[2], f[4][0], f[1])):
            if 2 * np.count_nonzero(taken[words]) <= len(words):
                taken[words] = True
                best[text, name] = max(best.get((text, name), (0.0, 0)), (share, int(starts[text] - words[0])))
        for (text, name), (share, place) in best.items():
            yield text, name, share, -place


def license_notices(
    docs: DataFrame, templates: dict[str, str] | None = None, share: float = 0.8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document and notice it contains: the id column, ``license``, ``containment`` and ``word``.

    ``templates`` gives a text by name, instead of the known licences. ``containment`` is the share
    of the template's 5-word shingles found together, at least ``share``; templates of up to 12 words must occur
    whole. ``word`` counts the words before the match. Case and ASCII punctuation do not matter. A notice inside
    a longer one that is found, such as the header in a licence's appendix, is not listed for itself.
    Null and empty texts have no notices; repeated rows give repeated results.
    """
    own = [(name, text, []) for name, text in (templates or {}).items()]
    known = Templates(own, [], [], share) if own else Templates(_TEXTS, _SHORT, _VERBS, share)
    kind = docs.schema[id_col].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, group in in_batches(t.as_py() for t in batch.column(1).cast(pa.binary())):
                rows = sorted(known.find(group))
                if rows:
                    text, name, found, word = zip(*rows)
                    ids = batch.column(0).take(pa.array([first + t for t in text]))
                    yield pa.record_batch([ids, pa.array(name), pa.array(found), pa.array(word, pa.int64())], names=[id_col, "license", "containment", "word"])

    return docs.select(F.col(id_col), F.col(text_col).alias("__text")).mapInArrow(
        scan, f"`{id_col}` {kind}, license string, containment double, word bigint"
    )
