"""Two-word phrases of the titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.functions.text import lower_word, split_title
from tallyrank.operators.joins import broadcast_if_bounded
from tallyrank.operators.tokens import stop_list
from tallyrank.sources import tables
from tallyrank.sources.scratch import saved


def neighbours(lines: DataFrame, stops: DataFrame) -> DataFrame:
    """Each two successive words of a title, in order: ``first``, ``second``. Stop words separate, empty pieces do not."""
    words = lines.select(F.array_remove(split_title(F.col("line")), "").alias("words")).where("size(words) > 1")
    pairs = words.select(F.inline(F.arrays_zip(
        F.slice("words", 1, F.size("words") - 1).alias("first"), F.slice("words", 2, F.size("words") - 1).alias("second")
    )))
    pairs = pairs.select(lower_word(F.col("first")).alias("first"), lower_word(F.col("second")).alias("second"))
    stops = broadcast_if_bounded(stops)
    for side in ("first", "second"):
        pairs = pairs.join(stops.withColumnRenamed("word", side), side, "left_anti")
    return pairs


def title_phrases(spark: SparkSession, tables_dir: str, least: int = 3) -> DataFrame:
    """Words that stand side by side more often than chance explains: ``first``, ``second``, ``cnt``, ``lift``.

    ``lift`` compares the count of a pair with what the counts of its first word in first place and of its second
    word in second place lead to expect. Pairs below ``least`` occurrences are left out. A line id counts once.
    """
    lines = tables.title_lines(spark, tables_dir).select("line_id", "line").where("line is not null").distinct()
    pairs = neighbours(lines, stop_list(tables.stopwords(spark, tables_dir)))
    counts = saved(pairs.groupBy("first", "second").agg(F.count(F.lit(1)).alias("cnt")), "word_pairs")
    total = counts.agg(F.sum("cnt")).first()[0] or 0
    found = counts.where(F.col("cnt") >= least)
    for side in ("first", "second"):
        # Only words of frequent pairs need their own counts.
        own = counts.groupBy(side).agg(F.sum("cnt").alias(f"n_{side}"), F.max("cnt").alias("most")).where(F.col("most") >= least)
        found = found.join(broadcast_if_bounded(own.drop("most")), side)
    seen = F.col("cnt").cast("decimal(19,0)") * F.lit(total).cast("decimal(19,0)")
    expected = F.col("n_first").cast("decimal(19,0)") * F.col("n_second").cast("decimal(19,0)")
    return found.where(seen > expected).select("first", "second", "cnt", (seen.cast("double") / expected.cast("double")).alias("lift"))
