"""SentencePiece encoding with the n best segmentations, and decoding.

A text is a path through the lattice of vocabulary pieces; a path's score is the sum of
its pieces' scores. A forward Viterbi pass gives the best score up to every position. A
search from the end backwards, with these scores as exact estimates of what is
still to come, meets complete paths in descending order (A*).

No piece goes on after a word's end, so words are segmented on their own, each
distinct one once per worker. The n best segmentations of a text change only the n - 1
words that lose least by it, and are combined from those.
"""

from __future__ import annotations

import hashlib
import heapq
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.llm.tokens import WordEncoder, by_bytes

GAP = "▁"
UNKNOWN_COST = 10.0  # below the least score, for a character without a piece, which is spelled in bytes


def n_best(text: str, pieces: dict[str, tuple[int, float]], longest: int, unknown: float, n: int) -> list[tuple[float, list[tuple[int, int]]]]:
    """The ``n`` best segmentations of ``text`` as (score, [(start, end), ...]), best first; ties: those found first.

    Characters that are no piece are segments of their own with the score ``unknown``. Among equal scores
    the search follows the path that has come furthest. As some piece leads on from every position without a loss,
    each segmentation then takes at most one step per character, however many are equally good.
    """
    size = len(text)
    best = [0.0] + [-np.inf] * size
    ending: list[list[tuple[float, int]]] = [[] for _ in range(size + 1)]
    for start in range(size):
        for end in range(start + 1, min(start + longest, size) + 1):
            piece = pieces.get(text[start:end])
            score = piece[1] if piece else unknown if end == start + 1 else None
            if score is not None:
                ending[end].append((best[start] + score, start))
                best[end] = max(best[end], best[start] + score)
    # For each position, what its last pieces lose against the best path to it, least first.
    ending = [sorted((best[end] - score, start) for score, start in last) for end, last in enumerate(ending)]
    found: list[tuple[float, list[tuple[int, int]]]] = []
    queue: list[tuple] = []  # (loss, start, order of arrival, which of the pieces that end at ``end``, loss before it, end, path after it)
    count = 0

    def choose(which: int, before: float, end: int, path: tuple) -> None:
        nonlocal count
        if which < len(ending[end]):
            count += 1
            more, start = ending[end][which]
            heapq.heappush(queue, (before + more, start, count, which, before, end, path))

    if not size:
        return [(0.0, [])][:n]
    choose(0, 0.0, size, ())
    while queue and len(found) < n:
        loss, at, _, which, before, end, path = heapq.heappop(queue)
        choose(which + 1, before, end, path)
        path = (at, end, path)
        if at:
            choose(0, loss, at, path)
            continue
        cuts = []
        while path:
            start, end, path = path
            cuts.append((start, end))
        found.append((best[size] - loss, cuts))
    return found


def best_and_loss(text: str, pieces: dict[str, tuple[int, float]], longest: int, unknown: float) -> tuple[float, float, list[tuple[int, int]]]:
    """The best score, what the second best segmentation loses against it, and the best one's cuts."""
    size = len(text)
    best, second, back = [0.0] + [-np.inf] * size, [-np.inf] * (size + 1), [0] * (size + 1)
    for start in range(size):
        one, two = best[start], second[start]
        for end in range(start + 1, min(start + longest, size) + 1):
            piece = pieces.get(text[start:end])
            if piece:
                score = piece[1]
            elif end == start + 1:
                score = unknown
            else:
                continue
            if one + score > best[end]:
                second[end] = max(best[end], two + score)
                best[end], back[end] = one + score, start
            elif one + score > second[end]:
                second[end] = one + score
    cuts, at = [], size
    while at:
        cuts.append((back[at], at))
        at = back[at]
    return best[size], best[size] - second[size], cuts[::-1]


class PieceEncoder(WordEncoder):
    """N-best encoder and decoder for a SentencePiece model whose pieces stay inside words."""

    def __init__(self, model: bytes, n: int):
        from sentencepiece import SentencePieceProcessor

        own = SentencePieceProcessor(model_proto=model)
        self.n = n
        self.names = [own.id_to_piece(i) for i in range(len(own))]
        usable = [i for i in range(len(own)) if not (own.is_control(i) or own.is_unknown(i) or own.is_byte(i) or own.is_unused(i))]
        self.pieces = {self.names[i]: (i, own.get_score(i)) for i in usable if self.names[i].strip(GAP)}
        # A piece that ends in white space other than a gap (such as "}\r") would cross a word's end.
        self.pieces = {p: v for p, v in self.pieces.items() if not p.strip(GAP)[1:].endswith(("\r", "\n", "\t", " "))}
        if any(GAP in p.lstrip(GAP) for p in self.pieces):
            raise ValueError("the model has pieces that span several words")
        self.unknown = min(score for _, score in self.pieces.values()) - UNKNOWN_COST
        # Runs of gaps may carry no real score in a model; they count like unknown characters.
        self.pieces |= {self.names[i]: (i, self.unknown) for i in usable if not self.names[i].strip(GAP)}
        self.longest = max(map(len, self.pieces))
        self.bytes = [own.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.byte_of = {i: b for b, i in enumerate(self.bytes)}
        self.forget()

    def forget(self) -> None:
        super().forget()
        self.words: list[str] = []
        self.score = np.zeros(0)
        self.loss = np.zeros(0)  # of a unit's second best segmentation
        self.exact = np.zeros(0, bool)  # whether a unit's ids decode to it
        self.options: dict[int, list[tuple[float, np.ndarray]]] = {}

    def _ids(self, text: str, cuts: list[tuple[int, int]]) -> list[int]:
        out: list[int] = []
        for start, end in cuts:
            piece = self.pieces.get(text[start:end])
            out += [piece[0]] if piece else [self.bytes[b] for b in text[start:end].encode()]
        return out

    def encode_units(self, words: list[str]) -> list[list[int]]:
        texts = [word.replace(" ", GAP) for word in words]
        found = [best_and_loss(text, self.pieces, self.longest, self.unknown) for text in texts]
        self.words += texts
        self.score = np.r_[self.score, [f[0] for f in found]]
        self.loss = np.r_[self.loss, [f[1] for f in found]]
        # A gap sign in the text itself comes back as a space; everything else survives.
        self.exact = np.r_[self.exact, [GAP not in word for word in words]]
        return [self._ids(text, f[2]) for text, f in zip(texts, found)]

    def _options(self, unit: int) -> list[tuple[float, np.ndarray]]:
        """What each of a unit's n best segmentations loses, and its ids."""
        if unit not in self.options:
            found = n_best(self.words[unit], self.pieces, self.longest, self.unknown, self.n)
            self.options[unit] = [(found[0][0] - s, np.array(self._ids(self.words[unit], cuts), np.uint32)) for s, cuts in found]
        return self.options[unit]

    def encode_n_best(self, texts: Sequence[bytes]) -> list[tuple[bool, list[tuple[float, np.ndarray]]]]:
        """For each text, whether decoding gives it back, and up to ``n`` segmentations as (score, ids), best first.

        An empty text has one segmentation, without pieces.
        """
        entry, per_text = self.units([b" " + t if t else t for t in texts])
        out, end = [], 0
        for count in per_text.tolist():
            units = entry[end : end + count]
            end += count
            size = self.count[units]
            stop = np.cumsum(size)
            ids = self.ids[np.repeat(self.first[units] - stop + size, size) + np.arange(size.sum())]
            loss = self.loss[units]
            few = min(self.n - 1, count)
            weak = np.argpartition(loss, few - 1)[:few] if few else []
            ways: list[tuple[float, tuple]] = [(0.0, ())]
            for u in sorted(int(w) for w in weak if loss[w] < np.inf):
                options = list(enumerate(self._options(int(units[u]))))
                ways = heapq.nsmallest(
                    self.n, [(lost + more, (*changed, (u, i)) if i else changed) for lost, changed in ways for i, (more, _) in options]
                )
            score, found = float(self.score[units].sum()), []
            for lost, changed in ways:
                parts, at = [], 0
                for u, i in changed:
                    parts += [ids[at : stop[u] - size[u]], self._options(int(units[u]))[i][1]]
                    at = stop[u]
                found.append((score - lost, np.concatenate([*parts, ids[at:]])))
            out.append((bool(self.exact[units].all()), found))
        return out

    def decode(self, ids: Sequence[int]) -> bytes:
        """The text of a sequence of ids: pieces joined, gaps as spaces, without the one that encoding puts first."""
        out = b"".join(bytes([self.byte_of[i]]) if i in self.byte_of else self.names[i].replace(GAP, " ").encode() for i in ids)
        return out[1:] if out[:1] == b" " else out


_encoders: dict[tuple[str, int], PieceEncoder] = {}


def piece_encoder(model: bytes, n: int) -> PieceEncoder:
    """This worker's encoder for a model, made once."""
    name = (hashlib.sha256(model).hexdigest(), n)
    if name not in _encoders:
        _encoders[name] = PieceEncoder(model, n)
    return _encoders[name]


def segmentations(docs: DataFrame, model_path: str, n: int = 5, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """One row per document and segmentation: the id column, ``rank`` from 1, ``score``, ``n_pieces``, ``ids_crc32`` and ``exact``.

    ``exact`` says whether decoding gives the text back. ``ids_crc32`` is taken over the ids as little-endian
    32-bit integers; ``with_ids`` adds them. A null or empty text has one segmentation without pieces.
    """
    with open(model_path, "rb") as f:
        model = f.read()
    kind = docs.schema[id_col].dataType.simpleString()

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = piece_encoder(model, n)
        for batch in batches:
            first = 0
            for group in by_bytes(t.as_py() for t in batch.column(1).cast(pa.binary())):
                rows = [
                    (first + i, rank, score, ids, exact)
                    for i, (exact, found) in enumerate(own.encode_n_best(group))
                    for rank, (score, ids) in enumerate(found, 1)
                ]
                first += len(group)
                at, rank, score, ids, exact = zip(*rows)
                columns = [
                    batch.column(0).take(pa.array(at)),
                    pa.array(rank, pa.int32()),
                    pa.array(score),
                    pa.array([len(x) for x in ids], pa.int64()),
                    pa.array([zlib.crc32(x.astype("<u4")) for x in ids], pa.int64()),
                    pa.array(exact),
                ]
                names = [id_col, "rank", "score", "n_pieces", "ids_crc32", "exact"]
                if with_ids:
                    columns.append(pa.array(ids, pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.record_batch(columns, names=names)

    return docs.select(F.col(id_col), F.col(text_col).alias("__text")).mapInArrow(
        segment, f"`{id_col}` {kind}, rank int, score double, n_pieces bigint, ids_crc32 bigint, exact boolean" + ", ids array<int>" * with_ids
    )
