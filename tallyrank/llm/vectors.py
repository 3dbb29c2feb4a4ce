"""Vectors prepared for nearest-neighbour search: valid ones only, equal ones together, in blocks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyrank.llm.scratch import saved
from tallyrank.operators.joins import broadcast_if_bounded


def usable(rows: DataFrame, id_col: str, vector_col: str, min_norm: bool) -> DataFrame:
    """``id`` and ``vector`` (doubles) of rows with an id and a vector of finite components; with ``min_norm`` not all zero."""
    v = F.col("vector")
    fine = v.isNotNull() & (F.size(v) > 0) & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    if min_norm:
        fine &= F.exists(v, lambda x: x != 0)
    rows = rows.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    return rows.where(F.col("id").isNotNull() & fine)


def distinct_vectors(rows: DataFrame, keep: int) -> DataFrame:
    """One row per distinct ``vector`` with its ``keep`` smallest ``ids``: no result lists more copies of a vector."""
    first = Window.partitionBy("vector").orderBy("id")
    return (
        rows.distinct()
        .withColumn("copy", F.row_number().over(first))
        .where(F.col("copy") <= keep)
        .groupBy("vector")
        .agg(F.sort_array(F.collect_list("id")).alias("ids"))
    )


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of vectors of one length as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def search_in_blocks(
    queries: DataFrame,
    shards: DataFrame,
    search: Callable[[np.ndarray, np.ndarray, dict], tuple[np.ndarray, np.ndarray, np.ndarray]],
    k: int,
    score_type: str,
    block: int = 2_000,
) -> DataFrame:
    """The ``k`` best candidates of every query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``shards`` has one row per shard of candidates (``shard``, ``width``, and what
    ``search`` needs). Queries travel in blocks of a fixed size to every shard that holds vectors of
    their length, so no task grows with either side: the list of shards is short and goes to the queries. ``search`` gets the ids and vectors of a
    block and a shard's row, and returns query ids, candidate ids and scores. Ties go to the smaller id.
    """
    blocks = F.floor(F.monotonically_increasing_id() / block)
    queries = saved(
        queries.withColumn("width", F.size("vector"))
        .groupBy("width", blocks.alias("block"))
        .agg(F.collect_list("id").alias("query_ids"), F.flatten(F.collect_list("vector")).alias("query_vectors")),
        "query_blocks",
    )

    def run(batches):
        for batch in batches:
            for row in range(len(batch)):
                part = batch.slice(row, 1)
                ids = part["query_ids"].flatten().to_numpy()
                vectors = part["query_vectors"].flatten().to_numpy().reshape(len(ids), -1)
                query, found, score = search(ids, vectors, {name: part[name] for name in part.schema.names})
                yield pa.record_batch([pa.array(query), pa.array(found), pa.array(score)], names=["query_id", "vec_id", "score"])

    spread = queries.join(broadcast_if_bounded(shards.select("shard", "width")), "width").repartition("shard", "block").join(shards.drop("width"), "shard")
    found = spread.mapInArrow(run, f"query_id bigint, vec_id bigint, score {score_type}")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.distinct()
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def best_of(query: np.ndarray, ids: list[np.ndarray], scores: list[np.ndarray], k: int) -> tuple[np.ndarray, ...]:
    """For each query, the ``k`` best of its candidates, itself left out, as flat columns."""
    out_q, out_v, out_s = [], [], []
    for q, v, s in zip(query.tolist(), ids, scores):
        other = v != q
        v, s = v[other], s[other]
        order = np.lexsort((v, -s))[:k]
        out_q.append(np.full(len(order), q))
        out_v.append(v[order])
        out_s.append(s[order])
    return np.concatenate(out_q), np.concatenate(out_v), np.concatenate(out_s)
