"""Approximate nearest neighbours through navigable small-world graphs, one per shard.

A shard's graph has layers: all vectors at the bottom, and a random sixteenth of each
layer in the one above. Every layer is a flat array of neighbour numbers. A
search enters at the top, follows neighbours towards the query, and takes the best
vectors it met as starting points one layer down. All queries of a block take
their steps together. The results of all shards are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.llm.scratch import saved
from tallyrank.llm.vectors import best_of, distinct_vectors, matrix, search_in_blocks

SHARD = 10_000  # vectors in a graph
LINKS = 32  # neighbours of a vector in a layer
NEAR = 64  # candidates among which neighbours are chosen
BEAM = 96  # vectors a search keeps in view
STRIDE = 4  # vectors whose neighbours are looked at in one step
THINNING = 16


def neighbours(points: np.ndarray) -> np.ndarray:
    """Flat neighbour array of one layer (``LINKS`` per point, -1 where fewer), for points of equal norm.

    A near point becomes a neighbour unless it is nearer to a neighbour chosen
    before; so links lead in different directions. Free places take links back
    from points that chose this one, then the nearest ones left.
    """
    n = len(points)
    near = min(NEAR, n - 1)
    out = np.full((n, LINKS), -1, np.int32)
    if near < 1:
        return out
    spare = np.full((n, LINKS), -1, np.int32)
    for at in range(0, n, 256):
        rows = np.arange(at, min(at + 256, n))
        like = points[rows] @ points.T
        like[np.arange(len(rows)), rows] = -np.inf
        close = np.argpartition(-like, near - 1, axis=1)[:, :near]
        close = np.take_along_axis(close, np.argsort(-np.take_along_axis(like, close, 1), axis=1), 1)
        own = np.take_along_axis(like, close, 1)
        among = np.einsum("rid,rjd->rij", points[close], points[close])
        chosen = np.zeros(close.shape, bool)
        for i in range(near):
            nearer = (among[:, i, :] > own[:, i, None]) & chosen
            chosen[:, i] = ~nearer.any(1) & (chosen.sum(1) < LINKS // 2)
        first = np.argsort(~chosen, axis=1, kind="stable")
        ordered = np.take_along_axis(close, first, 1)[:, :LINKS]
        picked = np.take_along_axis(chosen, first, 1)[:, :LINKS]
        out[rows, : ordered.shape[1]] = np.where(picked, ordered, -1)
        spare[rows, : ordered.shape[1]] = np.where(picked, -1, ordered)
    source, place = np.nonzero(out >= 0)
    target = out[source, place]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    nth = np.arange(len(target)) - np.searchsorted(target, target)
    slot = (out >= 0).sum(1)[target] + nth
    fits = slot < LINKS
    out[target[fits], slot[fits]] = source[fits]
    return np.where(out >= 0, out, spare)


def layers(n: int) -> list[int]:
    """Sizes of the layers, the bottom one first; each holds the first points of the one below."""
    sizes = [n]
    while sizes[-1] > 4 * LINKS:
        sizes.append(sizes[-1] // THINNING)
    return sizes


def walk(points: np.ndarray, graph: np.ndarray, queries: np.ndarray, start: np.ndarray, beam: int) -> np.ndarray:
    """For each query, up to ``beam`` nearest points met on the way from ``start`` (-1 where fewer), nearest first."""
    n, everyone = len(graph), np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), n + 1), bool)  # the last column stands for "none"
    seen[:, n] = True

    def look(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.sort(np.where(seen[everyone[: len(at)], at], n, at), axis=1)
        at[:, 1:][at[:, 1:] == at[:, :-1]] = n
        seen[everyone, at] = True
        like = np.einsum("qpd,qd->qp", points[np.minimum(at, n - 1)], queries)
        return at, np.where(at == n, -np.inf, like)

    view, like = look(np.where(start < 0, n, start))
    done = view == n
    while True:
        order = np.argsort(-like, axis=1, kind="stable")[:, :beam]
        view, like, done = (np.take_along_axis(x, order, 1) for x in (view, like, done))
        if done.all():
            return np.where(view == n, -1, view)
        turn = np.argsort(done, axis=1, kind="stable")[:, :STRIDE]  # the nearest ones not yet followed
        fresh = ~np.take_along_axis(done, turn, 1)
        step = np.where(fresh[:, :, None], graph[np.minimum(np.take_along_axis(view, turn, 1), n - 1)], -1).reshape(len(queries), -1)
        np.put_along_axis(done, turn, True, 1)
        more, more_like = look(np.where(step < 0, n, step))
        view, like = np.hstack([view, more]), np.hstack([like, more_like])
        done = np.hstack([done, more == n])


def nearest(points: np.ndarray, graphs: list[np.ndarray], queries: np.ndarray, beam: int = BEAM) -> np.ndarray:
    """The nearest points found for each query, by descending through the layers."""
    at = np.broadcast_to(np.arange(min(len(graphs[-1]), beam)), (len(queries), min(len(graphs[-1]), beam)))
    for graph in reversed(graphs):
        at = walk(points, graph, queries, at, beam if graph is graphs[0] else beam // 3)
    return at


def _lifted(vectors: np.ndarray) -> np.ndarray:
    """Vectors with one more component that gives all the same norm: the largest inner product is then the nearest."""
    square = (vectors**2).sum(1)
    top = square.max()
    lifted = np.column_stack([vectors, np.sqrt(np.maximum(top - square, 0))])
    return (lifted / np.sqrt(top)).astype(np.float32)


def _build(rows: pa.Table) -> pa.Table:
    ids = rows["ids"].combine_chunks()
    copies = np.diff(ids.offsets.to_numpy())
    vectors = matrix(rows["vector"])
    order = np.random.default_rng(len(vectors)).permutation(np.lexsort(vectors.T[:2]))
    points = _lifted(vectors)[order]
    graph = np.concatenate([neighbours(points[:size]) for size in layers(len(points))])
    one = lambda values, kind: pa.array([values], pa.list_(kind))
    return pa.table({
        "shard": rows["shard"][:1],
        "width": pa.array([vectors.shape[1]], pa.int32()),
        "ids": one(ids.take(pa.array(order)).flatten().to_numpy(), pa.int64()),
        "copies": one(copies[order], pa.int32()),
        "vectors": one(vectors[order].ravel(), pa.float64()),
        "neighbours": one(graph.ravel(), pa.int32()),
    })


def _searcher(k: int):
    def search(query_ids: np.ndarray, queries: np.ndarray, shard: dict) -> tuple[np.ndarray, ...]:
        flat = lambda name: shard[name].flatten().to_numpy()
        vectors = flat("vectors").reshape(-1, queries.shape[1])
        ids = np.split(flat("ids"), np.cumsum(flat("copies"))[:-1])
        sizes = layers(len(vectors))
        graphs = np.split(flat("neighbours").reshape(-1, LINKS), np.cumsum(sizes)[:-1])
        points = _lifted(vectors)
        found, scores = [], []
        for at in range(0, len(queries), 500):
            part = queries[at : at + 500]
            level = np.column_stack([part / np.linalg.norm(part, axis=1)[:, None], np.zeros(len(part))]).astype(np.float32)
            for q, row in zip(part, nearest(points, graphs, level, max(BEAM, 2 * k))):
                row = row[row >= 0]
                score = vectors[row] @ q
                found.append(np.concatenate([ids[i] for i in row]))
                scores.append(np.repeat(score, [len(ids[i]) for i in row]))
        return best_of(query_ids, found, scores, k)

    return search


def build_index(candidates: DataFrame, k: int = 20) -> DataFrame:
    """The index over ``id`` and ``vector``: one row per shard with its vectors and flat neighbour arrays.

    Every row is indexed; of equal vectors the ``k`` + 1 smallest ids are kept, as no result can list more.
    """
    shards = max(math.ceil(candidates.count() / SHARD), 1)
    return saved(
        distinct_vectors(candidates, k + 1)
        .withColumn("shard", F.concat_ws("-", F.size("vector"), F.pmod(F.xxhash64("vector"), F.lit(shards))))
        .groupBy("shard")
        .applyInArrow(_build, "shard string, width int, ids array<bigint>, copies array<int>, vectors array<double>, neighbours array<int>"),
        "graph_index",
    )


def nearest_neighbours(queries: DataFrame, index: DataFrame, k: int = 20) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` (inner product) of the ``k`` nearest found for every query.

    ``index`` comes from ``build_index`` with the same or a greater ``k``. Equal scores: smaller id first. A
    query never finds its own id, and only vectors of its own length.
    """
    return search_in_blocks(queries, index, _searcher(k), k, "double")
