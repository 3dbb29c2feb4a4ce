"""Document quality from a linear-chain conditional random field over lines.

Each line is labelled good or bad given features of its own and of the lines
beside it, and given the labels beside it. A document's quality is the mean
probability of its lines being good, weighted by their length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.llm.stretches import spread
from tallyrank.llm.tokens import by_bytes

CLASSES = 16  # of bytes, see _byte_classes


def _byte_classes() -> np.ndarray:
    classes = np.full(256, 15, np.uint8)
    for i, chars in enumerate(
        [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r", b".", b",", b"!?", b"'\"-;:()",
         b"#$%&*@", b"|", b"<>/\\", b"=_~^+`", b"[]{}"]
    ):
        classes[list(chars)] = i
    classes[0x80:0xC0] = 13  # inside a character
    classes[0xC0:] = 14
    return classes


_CLASS = _byte_classes()
_RANDOM = np.random.default_rng(5).integers(1, 2**40, 256)


def line_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A row of features per line, the lines of each text, and the bytes of each line (1 more than it has)."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    ends = np.flatnonzero(data == 10)
    size = np.diff(np.r_[-1, ends])
    per_text = np.diff(np.r_[0, np.searchsorted(ends, np.cumsum([len(t) + 1 for t in texts]))])
    line = np.repeat(np.arange(len(ends)), size)
    counts = np.bincount(line * CLASSES + _CLASS[data], minlength=len(ends) * CLASSES).reshape(-1, CLASSES).astype(float)
    counts[:, 15] -= 1  # the line's end
    length = np.maximum(size - 1, 1)[:, None]
    share = counts / length
    words = counts[:, 3] + 1
    letters = counts[:, [0, 1, 14]].sum(1)
    # Words that repeat the one before them, by the sum of a random number for each byte.
    gap = (_CLASS[data] == 3) | (data == 10)
    start = np.flatnonzero(~gap & np.r_[True, gap[:-1]])
    word = np.add.reduceat(np.where(gap, 0, _RANDOM[data]), start) if len(start) else start
    stammer = np.bincount(line[start[1:]], word[1:] == word[:-1], len(ends)) / words if len(start) > 1 else np.zeros(len(ends))
    # A line met before in its text, by its byte counts and a positional sum.
    place = np.arange(len(data)) - np.repeat(ends - size + 1, size)
    mark = np.bincount(line, data * np.sqrt(place + 2.0), len(ends))
    text = np.repeat(np.arange(len(texts)), per_text)
    order = np.lexsort((np.arange(len(ends)), mark, text))
    again = np.zeros(len(ends))
    again[order[1:]] = (text[order[1:]] == text[order[:-1]]) & (mark[order[1:]] == mark[order[:-1]]) & (size[order[1:]] > 1)
    own = np.column_stack([
        np.sqrt(share),
        share[:, 1] > 0.5,
        share[:, 6:12].sum(1) > 0.08,
        np.log(length[:, 0]) / 5,
        np.minimum(letters / words, 30) / 10,
        size <= 1,
        again,
        np.sqrt(stammer),
        stammer > 0.3,
    ])
    first = np.r_[True, text[1:] != text[:-1]]
    last = np.r_[first[1:], True]
    before = np.where(first[:, None], 0, np.roll(own, 1, axis=0))
    after = np.where(last[:, None], 0, np.roll(own, -1, axis=0))
    return np.column_stack([np.ones(len(own)), own, before, first, after, last]), per_text, size


def marginals(unary: np.ndarray, per_text: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each line being good, and of each pair of labels at each line and the one before.

    ``unary`` holds the score of the label good against bad, ``change[a, b]`` that of b
    following a. Forward and backward sums run over all texts at once, longest first.
    """
    n = len(unary)
    order = np.argsort(-per_text, kind="stable")
    start = (np.cumsum(per_text) - per_text)[order]
    running = np.searchsorted(-per_text[order], -np.arange(per_text.max(initial=0)), side="left")
    score = np.stack([np.zeros(n), unary], 1)
    forward, backward = np.zeros((n, 2)), np.zeros((n, 2))
    for k, live in enumerate(running.tolist()):
        at = start[:live] + k
        if k:
            forward[at] = np.logaddexp(*(forward[at - 1, a][:, None] + change[a] for a in (0, 1)))
        forward[at] += score[at]
        forward[at] -= forward[at].max(1, keepdims=True)
    for k in range(len(running) - 2, -1, -1):
        at = start[: running[k + 1]] + k
        beyond = score[at + 1] + backward[at + 1]
        backward[at] = np.logaddexp(*(beyond[:, b][:, None] + change[:, b] for b in (0, 1)))
        backward[at] -= backward[at].max(1, keepdims=True)
    both = forward + backward
    good = 1 / (1 + np.exp(np.clip(both[:, 0] - both[:, 1], -700, 700)))
    inner = np.ones(n, bool)
    inner[start] = False
    inner = np.flatnonzero(inner)
    pair = forward[inner - 1][:, :, None] + change + (score + backward)[inner][:, None, :]
    pair = np.exp(pair - pair.max((1, 2), keepdims=True))
    return good, pair / pair.sum((1, 2), keepdims=True)


class QualityModel:
    """Weights of the field; ``fit`` maximises the likelihood of labelled lines by gradient steps."""

    def __init__(self) -> None:
        self.weights = np.zeros(0)
        self.change = np.zeros((2, 2))

    def fit(self, texts: list[bytes], labels: list[int], steps: int = 200, rate: float = 0.1, decay: float = 1e-4) -> QualityModel:
        """Learn from texts whose lines all carry their text's label; good and bad lines weigh the same in sum."""
        x, per_text, size = line_features(texts)
        y = np.repeat(np.array(labels), per_text)
        inner = np.ones(len(y), bool)
        inner[np.cumsum(per_text) - per_text] = False
        inner = np.flatnonzero(inner)
        weight = 0.5 / np.maximum(np.bincount(y, minlength=2), 1)[y]
        seen = np.zeros((2, 2))
        np.add.at(seen, (y[inner - 1], y[inner]), weight[inner])
        theta = np.zeros(x.shape[1] + 4)
        mean, square = np.zeros_like(theta), np.zeros_like(theta)
        for step in range(1, steps + 1):
            good, pair = marginals(x @ theta[:-4], per_text, theta[-4:].reshape(2, 2))
            slope = np.r_[x.T @ (weight * (y - good)), (seen - np.tensordot(weight[inner], pair, 1)).ravel()] - decay * theta
            mean = 0.9 * mean + 0.1 * slope
            square = 0.99 * square + 0.01 * slope**2
            theta += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        self.weights, self.change = theta[:-4], theta[-4:].reshape(2, 2)
        return self

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Quality of each text between 0 and 1: the length-weighted mean of its lines' marginals."""
        x, per_text, size = line_features(texts)
        good, _ = marginals(x @ self.weights, per_text, self.change)
        text = np.repeat(np.arange(len(texts)), per_text)
        return np.clip(np.bincount(text, good * size, len(texts)) / np.bincount(text, size, len(texts)), 0, 1)


def learn_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    sample: int = 3_000,
    longest: int = 20_000,
) -> QualityModel | None:
    """A model learned from ``sample`` labelled documents, chosen by the hash of their id.

    ``labels`` gives 1 (good) or 0 (bad) per id; null labels are left out. Of texts longer
    than ``longest`` characters, stretches of lines from all over them are learned. Without labelled documents of both kinds the result is None.
    """
    chosen = (
        labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("__id"), F.col(label_col).cast("int").alias("__label"))
        .orderBy(F.xxhash64("__id"), "__label")
        .limit(sample)
    )
    rows = (
        docs.join(F.broadcast(chosen), F.col(id_col) == F.col("__id"))
        .select("__id", "__label", spread(F.coalesce(F.col(text_col), F.lit("")), longest, "\n").alias("text"))
        .collect()
    )
    rows.sort(key=lambda r: (r["__id"], r["__label"], r.text))
    if len({r["__label"] for r in rows}) < 2:
        return None
    return QualityModel().fit([r.text.encode() for r in rows], [int(r["__label"] > 0) for r in rows])


def score_quality(docs: DataFrame, model: QualityModel | None, text_col: str = "text", score_col: str = "quality_score") -> DataFrame:
    """``docs`` with the quality of each whole text, from 0 to 1.

    A null text counts as empty, which is one line without text. Without a model every
    text scores 0.5. An existing column ``score_col`` is replaced.
    """
    if model is None:
        return docs.withColumn(score_col, F.lit(0.5))

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            groups = [model.score(group) for group in by_bytes(t.as_py() for t in batch.cast(pa.binary()))]
            yield pa.array(np.concatenate([np.zeros(0), *groups]))

    score.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return docs.withColumn(score_col, F.arrow_udf(score, "double")(F.col(text_col)))
