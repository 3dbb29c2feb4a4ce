"""A topic model for short texts: each text is of one topic, each topic prefers certain words.

It is fitted by expectation maximisation. In every round each task weighs the topics of its
own texts and adds up their words; only these sums, a number for each word and topic, leave the tasks. In the
first rounds the weights are blurred, so that the result hardly depends on the random start.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SMOOTHING = 50.0  # words added to each topic, in the proportions of the whole vocabulary


@dataclass
class TopicModel:
    """``words`` by falling count; ``chance[t, w]`` of a word in a topic, ``size[t]`` the share of texts of a topic."""

    words: list[str]
    frequency: np.ndarray
    chance: np.ndarray
    size: np.ndarray

    def evidence(self, texts: np.ndarray, words: np.ndarray, count: int) -> np.ndarray:
        """For each of ``count`` texts, the log chance of its words and a topic, from (text, word) pairs."""
        logs = np.log(self.chance)
        return np.log(self.size) + np.column_stack([np.bincount(texts, row[words], count) for row in logs])

    def top_words(self, n: int = 10) -> list[list[str]]:
        """The words that mark each topic: those that raise its chance most, weighed by how often they occur in it."""
        weight = self.chance * np.log(self.chance / self.frequency)
        return [[self.words[i] for i in row[:n]] for row in np.argsort(-weight, axis=1)]


def weights(evidence: np.ndarray, sharpness: float = 1.0) -> np.ndarray:
    shifted = np.exp(sharpness * (evidence - evidence.max(axis=1, keepdims=True)))
    return shifted / shifted.sum(axis=1, keepdims=True)


def in_vocabulary(texts: DataFrame, words: DataFrame) -> DataFrame:
    """``texts`` (``id``, ``word``, a row per occurrence) as ``id`` and the array ``words`` of word numbers; unknown words go."""
    return texts.join(F.broadcast(words), "word").groupBy("id").agg(F.collect_list("no").alias("words"))


def vocabulary(texts: DataFrame, most: int) -> DataFrame:
    """The ``most`` frequent words with their counts, numbered from 0: ``word``, ``cnt``, ``no``."""
    top = texts.groupBy("word").agg(F.count(F.lit(1)).alias("cnt")).orderBy(F.desc("cnt"), "word").limit(most)
    rows = [(r.word, r.cnt, i) for i, r in enumerate(top.collect())]
    return texts.sparkSession.createDataFrame(rows, "word string, cnt bigint, no int")


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A column of word arrays as (text, word) pairs."""
    sizes = np.diff(column.offsets.to_numpy())
    return np.repeat(np.arange(len(column)), sizes), column.flatten().to_numpy()


def fit_topics(texts: DataFrame, words: DataFrame, topics: int, rounds: int = 40, seed: int = 1) -> TopicModel:
    """Learn ``topics`` topics from ``texts`` (column ``words`` of word numbers), read once in each round.

    ``words`` is their vocabulary. The first half of the rounds goes from blurred to full weights;
    after that the fit ends once the sizes of the topics stand still.
    """
    listed = words.orderBy("no").collect()
    count = np.array([r.cnt for r in listed], float)
    frequency = count / max(count.sum(), 1)
    random = np.random.default_rng(seed).normal(scale=0.5, size=(topics, len(listed)))
    model = TopicModel([r.word for r in listed], frequency, np.zeros(0), np.full(topics, 1 / topics))
    model.chance = frequency * np.exp(random)
    model.chance /= np.maximum(model.chance.sum(axis=1, keepdims=True), 1e-300)
    if not listed:
        return model

    def add_up(sharpness: float):
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((topics, len(listed) + 1))
            for batch in batches:
                text, word = flat(batch["words"])
                share = weights(model.evidence(text, word, len(batch)), sharpness)
                total[:, -1] += share.sum(axis=0)
                for topic in range(topics):
                    total[topic, :-1] += np.bincount(word, share[text, topic], len(listed))
            cells = np.flatnonzero(total)
            yield pa.record_batch([pa.array(cells), pa.array(total.ravel()[cells])], names=["cell", "value"])

        return add

    for i in range(rounds):
        sharpness = min(1.0, 0.1 + 1.8 * i / rounds)
        sums = texts.select("words").mapInArrow(add_up(sharpness), "cell bigint, value double").groupBy("cell").agg(F.sum("value"))
        total = np.zeros(topics * (len(listed) + 1))
        for cell, value in sums.collect():
            total[cell] = value
        total = total.reshape(topics, -1)
        before, model.size = model.size, (total[:, -1] + 1) / (total[:, -1] + 1).sum()
        model.chance = total[:, :-1] + SMOOTHING * frequency
        model.chance /= model.chance.sum(axis=1, keepdims=True)
        if sharpness == 1 and np.abs(model.size - before).max() < 1e-5:
            break
    return model


def topic_of(texts: DataFrame, model: TopicModel) -> DataFrame:
    """``texts`` with ``topic`` (from 0), the likeliest one, and ``share``, how likely it is."""

    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for words in batches:
            share = weights(model.evidence(*flat(words), len(words)))
            yield pa.StructArray.from_arrays([pa.array(share.argmax(1).astype(np.int32)), pa.array(share.max(1))], ["topic", "share"])

    find.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    found = F.arrow_udf(find, "topic int, share double")(F.col("words"))
    return texts.withColumn("_found", found).select(*texts.columns, "_found.*")


def cost_of_words(texts: DataFrame, model: TopicModel) -> tuple[float, float]:
    """How surprising a word is, given the others of its text, and given word frequencies alone (mean of -log chance).

    On texts that the model has not seen, the first is below the second if it learned anything of use.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, word = flat(batch["words"])
            if len(word):
                own = model.chance[:, word].T
                others = weights(model.evidence(text, word, len(batch))[text] - np.log(own))
                cost = [-np.log((others * own).sum(axis=1)).sum(), -np.log(model.frequency[word]).sum(), float(len(word))]
                yield pa.record_batch([pa.array([c]) for c in cost], names=["topics", "frequency", "words"])

    sums = texts.select("words").mapInArrow(judge, "topics double, frequency double, words double").groupBy().sum().first()
    return sums[0] / sums[2], sums[1] / sums[2]
