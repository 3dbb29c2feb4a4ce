"""Exact integer statistics of a count column, as five labelled rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STAT_NAMES = ("Mean", "Sum", "Min", "Max", "Var")


def integer_stats(counts: DataFrame, col: str = "cnt") -> DataFrame:
    """Mean, Sum, Min, Max and Var of ``col`` in integer arithmetic.

    ``Mean = floor(Sum / k)`` and ``Var = floor(sum((c - Mean)^2) / k)`` about the
    truncated mean, with ``k`` the number of rows. The sum of squares is
    expanded (``q - 2 m s + k m^2``) so one aggregation pass suffices; it runs
    in 38-digit decimals so large counts cannot overflow. No rows give five
    null values. Rows come with an ``ord`` column (0 to 4) for writing in order.
    """
    c = F.col(col).cast("decimal(38,0)")
    agg = counts.agg(
        F.count(F.col(col)).alias("k"),
        F.sum(c).alias("s"),
        F.sum(c * c).alias("q"),
        F.min(F.col(col)).alias("mn"),
        F.max(F.col(col)).alias("mx"),
    )
    k = F.col("k").cast("decimal(38,0)")
    mean = F.when(F.col("k") > 0, F.floor(F.col("s") / k))
    with_mean = agg.withColumn("m", mean.cast("decimal(38,0)"))
    m = F.col("m")
    var = F.when(
        F.col("k") > 0,
        F.floor((F.col("q") - F.lit(2) * m * F.col("s") + k * m * m) / k),
    )
    wide = with_mean.select(
        F.col("m").cast("bigint").alias("Mean"),
        F.col("s").cast("bigint").alias("Sum"),
        F.col("mn").cast("bigint").alias("Min"),
        F.col("mx").cast("bigint").alias("Max"),
        var.cast("bigint").alias("Var"),
    )
    return wide.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(i).alias("ord"), F.lit(name).alias("stat"), F.col(name).alias("value"))
                    for i, name in enumerate(STAT_NAMES)
                ]
            )
        )
    )
