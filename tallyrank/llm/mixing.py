"""A training mix in which each source has its target share of the words.

A source whose target exceeds its size is repeated whole; what is then left of the target is a
budget that some of its documents fill once more. How many of each length is
a subset-sum problem over the counts of documents by exact length: the same share of every length
first, and bounded-knapsack dynamic programming for the words still missing. Which documents of a
length are taken is drawn by a seeded hash of their ids.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyrank.llm.scratch import saved
from tallyrank.operators.joins import broadcast_if_bounded
from tallyrank.operators.ordering import numbered

WORD = r"[^\x20\x09-\x0D]+"
TABLE = 1 << 16  # words that dynamic programming covers; longer documents are placed before
BUCKETS = 1024  # parts in which the documents of one source and length are drawn


def fit_budget(sizes: Sequence[int], counts: Sequence[int], budget: int) -> list[int]:
    """How many documents of each size to take, out of ``counts``, so that their words come near ``budget``."""
    total = sum(s * c for s, c in zip(sizes, counts))
    if budget >= total:
        return list(counts)
    taken = [c * budget // total for c in counts]
    left = budget - sum(s * t for s, t in zip(sizes, taken))
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        if left <= TABLE:
            break
        more = min(counts[i] - taken[i], left // sizes[i], -(-(left - TABLE) // sizes[i]))
        taken[i] += more
        left -= more * sizes[i]
    # Sums beyond twice the rest are farther from it than no document at all.
    most = 2 * left
    items = []
    for i, size in enumerate(sizes):
        free, step = min(counts[i] - taken[i], most // size), 1
        while free > 0:
            items.append((i, min(step, free)))
            free, step = free - step, 2 * step
    reached, last = np.zeros(most + 1, bool), np.full(most + 1, -1)
    reached[0] = True
    for at, (i, number) in enumerate(items):
        if reached[left]:
            break
        words = sizes[i] * number
        new = np.flatnonzero(reached[: most + 1 - words] & ~reached[words:]) + words
        reached[new], last[new] = True, at
    sums = np.flatnonzero(reached)
    found = int(sums[np.abs(sums - left).argmin()])
    while found:
        i, number = items[last[found]]
        taken[i] += number
        found -= sizes[i] * number
    return taken


def _fill(key: tuple, rows: pa.Table) -> pa.Table:
    sizes, counts = rows["size"].to_pylist(), rows["docs"].to_pylist()
    target, size = rows["target"][0].as_py(), rows["source_size"][0].as_py()
    rounds = int(target // size)
    drawn = fit_budget(sizes, counts, round(target - rounds * size))
    return pa.table([rows["source_key"], rows["size"], pa.array([rounds] * len(sizes), pa.int64()), pa.array(drawn, pa.int64())],
                    names=["source_key", "size", "rounds", "drawn"])


def source_targets(sources: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """``sources`` (``source_key``, ``source_size``) with ``target``.

    All words are shared out by ``weights``, which go round in the order of the keys. A target stops at ``most``
    times the source's size; the others share the excess by weight, until none is above.
    """
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("place") % len(weights) + 1).cast("int"))
    sources = saved(numbered(sources, "source_key").withColumn("weight", weight), "source_weights")
    limit, level, full = F.col("source_size") * float(most), 0.0, -1
    while True:
        at_limit = F.col("weight") * level >= limit
        found = sources.agg(
            F.sum("source_size").alias("words"),
            F.sum(F.when(at_limit, limit).otherwise(0.0)).alias("spent"),
            F.sum(F.when(~at_limit, F.col("weight"))).alias("weight"),
            F.count_if(at_limit).alias("full"),
        ).first()
        if found.full == full or not found.weight:
            break
        level, full = (found.words - found.spent) / found.weight, found.full
    return sources.select("source_key", "source_size", F.least(limit, F.col("weight") * level).alias("target"))


def mixed_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = (5, 2, 1),
    most: int = 3,
    seed: int = 0,
) -> DataFrame:
    """How often the mix takes each document: ``id``, ``size`` (words), ``source_size``, ``target``, ``copies``.

    ``weights`` apply to the sources in code point order, null last, over and over. No document
    is taken more than ``most`` times. Null and empty texts have no words and are never taken. Rows that repeat
    an id are documents of their own. The same rows and ``seed`` always give the same mix.
    """
    source = F.col(source_col).cast("string")
    rows = saved(
        docs.select(
            F.col(id_col).alias("id"),
            F.coalesce(F.concat(F.lit("0"), source), F.lit("1")).alias("source_key"),  # null last, and equal to itself
            F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
            F.xxhash64(F.col(id_col), F.lit(seed)).alias("draw"),
        ).withColumn("bucket", F.pmod("draw", F.lit(BUCKETS))),
        "document_sizes",
    )
    parts = saved(rows.groupBy("source_key", "size", "bucket").agg(F.count("*").alias("docs")), "size_counts")
    lengths = parts.groupBy("source_key", "size").agg(F.sum("docs").alias("docs"))
    sources = lengths.groupBy("source_key").agg(F.sum(F.col("size") * F.col("docs")).alias("source_size"))
    targets = saved(source_targets(sources, weights, most), "source_targets")
    drawn = (
        lengths.where("size > 0")
        .join(broadcast_if_bounded(targets), "source_key")
        .groupBy("source_key")
        .applyInArrow(_fill, "source_key string, size bigint, rounds bigint, drawn bigint")
    )
    # A document is drawn if fewer than ``drawn`` of its length come before it, by bucket and then by hash.
    earlier = Window.partitionBy("source_key", "size").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("docs").over(earlier), F.lit(0))).drop("docs")
    parts = parts.join(drawn, ["source_key", "size"], "left")
    here = Window.partitionBy("source_key", "size", "bucket").orderBy("draw", "id")
    more = (F.col("before") + F.row_number().over(here) <= F.col("drawn")).cast("bigint")
    return (
        rows.join(parts, ["source_key", "size", "bucket"])
        .withColumn("copies", F.coalesce(F.col("rounds") + more, F.lit(0)))
        .join(broadcast_if_bounded(targets), "source_key")
        .select("id", "size", "source_size", "target", "copies")
    )
