"""Connected components of an undirected graph in few rounds, however long its paths are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.sources import paths


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node it is connected to, for every node of ``edges``.

    ``edges`` has the columns ``src`` and ``dst`` of one ordered type; direction,
    repeats, self-links and nulls (left out) do not matter. Nodes with no edge to another node
    are absent. Each round first links every node's greater neighbours to the
    least of its neighbourhood, then its lesser neighbours and itself, so paths
    shrink to stars in a number of rounds that grows with the logarithm of their
    length. It ends when a round changes nothing. Each round is written to the
    shared work folder, so a lost executor costs one round at most.
    """
    spark = edges.sparkSession
    root = paths.fresh_dir(spark, "components")

    def linked(lesser: DataFrame, step: str, distinct: bool = True) -> DataFrame:
        path = f"{root}/{step}"
        lesser = lesser.where("src > dst")
        (lesser.distinct() if distinct else lesser).write.parquet(path)
        return spark.read.schema(lesser.schema).parquet(path)

    def state(links: DataFrame) -> tuple:
        return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(20,0)"))).first())

    low, high = F.least("src", "dst").alias("dst"), F.greatest("src", "dst").alias("src")
    links = linked(edges.where("src is not null and dst is not null").select(high, low), "start")
    before, rounds = state(links), 0
    while True:
        both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        least = both.groupBy("src").agg(F.min("dst").alias("least"))
        # A node's least neighbour; the node itself may be less.
        least = least.select("src", F.least("src", "least").alias("least"))
        up = links.select(F.col("dst").alias("src"), F.col("src").alias("greater")).join(least, "src")
        links = linked(up.select(F.col("greater").alias("src"), F.col("least").alias("dst")), f"greater-{rounds}", distinct=False)
        least = links.groupBy("src").agg(F.min("dst").alias("least"))
        down = links.join(least, "src")
        links = linked(
            down.select(F.col("dst").alias("src"), F.col("least").alias("dst")).unionByName(
                least.select("src", F.col("least").alias("dst"))
            ),
            f"lesser-{rounds}",
        )
        after, rounds = state(links), rounds + 1
        if after == before:
            break
        before = after
    centres = links.select(F.col("dst").alias("node")).distinct()
    return links.select(F.col("src").alias("node"), F.col("dst").alias("component")).unionByName(
        centres.select("node", F.col("node").alias("component"))
    )
