"""Bounded-memory estimates: distinct counts, heavy hitters, quantiles and a count-min sketch.

All are Spark aggregates whose partial states are merged across tasks, so each
task holds a fixed-size summary however large or skewed its input is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Items tracked by the frequent-items summary; its count error is about
# 3.5 / MAX_TRACKED of the total, i.e. below 0.001 of all occurrences.
MAX_TRACKED = 8192


def approx_distinct(df: DataFrame, col: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct values of ``col`` (relative std. error ``rsd``)."""
    return df.agg(F.approx_count_distinct(col, rsd).cast("double").alias("estimate"))


def approx_top(df: DataFrame, col: str, n: int, max_tracked: int = MAX_TRACKED) -> DataFrame:
    """Estimated ``n`` most frequent values of ``col`` in one pass: ``item``, ``cnt`` (double)."""
    top = df.agg(F.expr(f"approx_top_k(`{col}`, {int(n)}, {int(max_tracked)})").alias("top"))
    return top.select(F.inline("top")).select("item", F.col("count").cast("double").alias("cnt"))


def approx_quantiles(df: DataFrame, col: str, qs: list[float], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles (rank error ``1 / accuracy``): ``q``, ``value``."""
    est = df.agg(F.percentile_approx(col, list(qs), accuracy).alias("v"))
    return est.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("value")))
    ).select(F.col("q").cast("double"), F.col("value").cast("bigint"))


def count_min_estimates(df: DataFrame, col: str, depth: int = 5, width: int = 8192) -> DataFrame:
    """Count-min sketch estimate for every distinct value of ``col``: ``col``, ``cnt``.

    The sketch is ``depth`` rows of ``width`` counters; value v adds one to cell
    ``(i, hash_i(v) mod width)`` of each row i. Building it is an aggregation
    with at most ``depth * width`` groups, partially merged in every task. An
    estimate is the smallest of a value's ``depth`` cells, so it never falls
    below the true count; with ``width = 8192`` and ``depth = 5`` it exceeds it
    by more than 1/2000 of all occurrences for about one value in a thousand.
    The sketch (``depth * width`` rows) is the broadcast side of the lookup.
    """
    rows = F.array(*[F.lit(i) for i in range(depth)])
    # Both sides of the lookup start from the same counts, whose shuffle Spark reuses; the
    # filter keeps the count in both, without which their plans would differ.
    counts = df.groupBy(F.col(col).alias("_v")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 0")
    probes = counts.select("_v", "_n", F.explode(rows).alias("row")).withColumn(
        "cell", F.pmod(F.xxhash64(F.col("row"), F.col("_v")), F.lit(width))
    )
    cells = probes.groupBy("row", "cell").agg(F.sum("_n").alias("c"))
    return (
        probes.join(F.broadcast(cells), ["row", "cell"])
        .groupBy("_v")
        .agg(F.min("c").cast("bigint").alias("cnt"))
        .withColumnRenamed("_v", col)
    )
