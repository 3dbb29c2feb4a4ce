"""Positions in a total order, and unbroken runs of them, without gathering the rows of a key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyrank.sources.scratch import saved

BLOCK = 4096  # successive places whose runs are found in one window


def numbered(rows: DataFrame, *by: str) -> DataFrame:
    """``rows`` with ``place``, their position from 0 in the order of ``by``.

    The rows are sorted over all tasks by ranges of ``by``; only the number of rows of
    each range is added up in one place.
    """
    ordered = rows.repartitionByRange(*by).sortWithinPartitions(*by)
    ordered = saved(ordered.withColumn("_part", F.spark_partition_id()).withColumn("_id", F.monotonically_increasing_id()), "in_order")
    parts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("rows"), F.min("_id").alias("first"))
    before = F.sum("rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    shift = parts.select("_part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("_shift"))
    return ordered.join(F.broadcast(shift), "_part").withColumn("place", F.col("_id") + F.col("_shift")).drop("_part", "_id", "_shift")


def unbroken_runs(rows: DataFrame, keys: Sequence[str], first: dict[str, Column], last: dict[str, Column]) -> DataFrame:
    """One row per key and longest run of successive ``place`` values: ``keys``, ``length``, and the named columns.

    ``first`` and ``last`` name columns to take from the first and the last row of a run. A key has each
    place at most once. Runs are found within blocks of places; those that
    touch the edge of a block are then joined. So a key with a great share of all rows is dealt
    to many tasks, and at most two runs for each of its blocks meet again.
    """
    block = F.floor(F.col("place") / BLOCK)
    inside = Window.partitionBy(*keys, "_block").orderBy("place")
    parts = rows.withColumn("_block", block).withColumn("_run", F.col("place") - F.row_number().over(inside))
    parts = parts.groupBy(*keys, "_block", "_run").agg(
        F.min("place").alias("_from"),
        F.max("place").alias("_to"),
        *[F.min_by(c, "place").alias(name) for name, c in first.items()],
        *[F.max_by(c, "place").alias(name) for name, c in last.items()],
    )
    edge = (F.col("_from") % BLOCK == 0) | (F.col("_to") % BLOCK == BLOCK - 1)
    parts = parts.withColumn("_group", F.when(edge, -1).otherwise(F.col("_block")))
    across = Window.partitionBy(*keys, "_group").orderBy("_from")
    new = F.coalesce(F.lag("_to").over(across) + 1 != F.col("_from"), F.lit(True)).cast("int")
    parts = parts.withColumn("_new", new).withColumn("_run", F.sum("_new").over(across))
    return parts.groupBy(*keys, "_group", "_run").agg(
        (F.max("_to") - F.min("_from") + 1).alias("length"),
        *[F.min_by(name, "_from").alias(name) for name in first],
        *[F.max_by(name, "_from").alias(name) for name in last],
    ).drop("_group", "_run")
