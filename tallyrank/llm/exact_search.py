"""Exact search for the largest inner products, through vector-approximation files.

Beside the exact vectors, each shard keeps every component as a one-byte cell. The
cells bound each inner product from both sides. A query scans the cells, drops what cannot be
among its best, and reads exact vectors in the order of their bounds until no
unread one can still enter the result.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.llm.scratch import saved
from tallyrank.llm.vectors import best_of, distinct_vectors, matrix, search_in_blocks

SHARD = 10_000  # vectors
CELLS = 256


def _approximate(rows: pa.Table) -> pa.Table:
    exact = matrix(rows["vector"]).astype(np.int64)
    low = exact.min(0)
    step = (exact.max(0) - low) // CELLS + 1
    ids = rows["ids"].combine_chunks()
    one = lambda values, kind: pa.array([values], pa.list_(kind))
    return pa.table({
        "shard": rows["shard"][:1],
        "width": pa.array([exact.shape[1]], pa.int32()),
        "ids": one(ids.flatten().to_numpy(), pa.int64()),
        "copies": one(np.diff(ids.offsets.to_numpy()), pa.int32()),
        "exact": one(exact.ravel(), pa.int64()),
        "low": one(low, pa.int64()),
        "step": one(step, pa.int64()),
        "cells": pa.array([((exact - low) // step).astype(np.uint8).tobytes()], pa.binary()),
    })


def _searcher(k: int):
    def search(query_ids: np.ndarray, queries: np.ndarray, shard: dict) -> tuple[np.ndarray, ...]:
        width = queries.shape[1]
        flat = lambda name: shard[name].flatten().to_numpy()
        exact, low, step = flat("exact").reshape(-1, width), flat("low"), flat("step")
        ids = np.split(flat("ids"), np.cumsum(flat("copies"))[:-1])
        middle = np.frombuffer(shard["cells"][0].as_py(), np.uint8).reshape(-1, width) * step + low + (step - 1) / 2
        size = np.maximum(np.abs(low.astype(float)), np.abs(low + step * float(CELLS)))
        if len(queries) and (np.abs(queries).astype(float) @ size).max() >= 2**63:
            raise ValueError("inner products exceed 64 bits")
        doubt = (step - 1) / 2 + size * (width + 4) * 2.0**-52  # half a cell, and what doubles round off
        found, scores = [], []
        need = min(k + 1, len(exact))  # one more, as the query itself may be among them
        for at in range(0, len(queries), 256):
            part = queries[at : at + 256].astype(float)
            guess = part @ middle.T
            slack = np.abs(part) @ doubt + 1
            # The best lower bounds of ``need`` vectors set what an upper bound has to reach.
            least = np.partition(guess, len(exact) - need, axis=1)[:, len(exact) - need] - slack
            for row, q in enumerate(queries[at : at + 256].astype(np.int64)):
                upper = guess[row] + slack[row]
                left = np.flatnonzero(upper >= least[row])
                left = left[np.argsort(-upper[left], kind="stable")]
                score = np.zeros(0, np.int64)
                read = 0
                while read < len(left):
                    if read >= need and np.partition(score, read - need)[read - need] > upper[left[read]]:
                        break
                    score = np.r_[score, exact[left[read : read + 2 * need]] @ q]
                    read = len(score)
                left = left[:read]
                top = np.flatnonzero(score >= np.partition(score, read - need)[read - need])
                found.append(np.concatenate([ids[i] for i in left[top]]))
                scores.append(np.repeat(score[top], [len(ids[i]) for i in left[top]]))
        return best_of(query_ids, found, scores, k)

    return search


def largest_products(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` largest inner products of every query.

    Both tables have an ``id`` and a ``vector`` of whole numbers (see
    ``vectors.usable``); it is an error when products may exceed 64 bits. Equal scores: smaller id first. A query never finds its own id, and only vectors
    of its own length. Of rows with equal id and vector one counts.
    """
    distinct = distinct_vectors(candidates, k + 1)
    shards = max(math.ceil(candidates.count() / SHARD), 1)
    parts = saved(
        distinct.withColumn("shard", F.concat_ws("-", F.size("vector"), F.pmod(F.xxhash64("vector"), F.lit(shards))))
        .groupBy("shard")
        .applyInArrow(
            _approximate,
            "shard string, width int, ids array<bigint>, copies array<int>, exact array<bigint>, low array<bigint>, step array<bigint>, cells binary",
        ),
        "approximation_files",
    )
    return search_in_blocks(queries, parts, _searcher(k), k, "bigint")
