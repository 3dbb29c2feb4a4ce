"""Approximate jobs: one pass, bounded memory, with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.operators import graph, ranking, sketches, tokens
from tallyrank.plans import links, titles
from tallyrank.sources import tables

IN_DEGREE_QUANTILES = [0.5, 0.9, 0.99, 0.999]


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct non-empty, non-stop words: ``words`` (double)."""
    toks = titles.kept_tokens(spark, tables_dir, drop_empty=True)
    return sketches.approx_distinct(toks, "word").withColumnRenamed("estimate", "words")


def approx_top_title_words(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Estimated ``n`` most frequent words from a frequent-items summary: ``word``, ``cnt``."""
    ranking.check_n(n)
    toks = titles.kept_tokens(spark, tables_dir, drop_empty=True)
    return sketches.approx_top(toks, "word", n).withColumnRenamed("item", "word")


def approx_top_popular_pages(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Estimated ``n`` most linked pages from a frequent-items summary of link targets."""
    ranking.check_n(n)
    pairs = graph.link_pairs(tables.link_lines(spark, tables_dir))
    return sketches.approx_top(pairs, "target_id", n).select(
        F.col("item").cast("bigint").alias("page_id"), "cnt"
    )


def approx_in_degree_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate in-degree at quantiles 0.5, 0.9, 0.99 and 0.999 over all pages."""
    return sketches.approx_quantiles(links.page_in_degree(spark, tables_dir), "cnt", IN_DEGREE_QUANTILES)


def sampled_word_count(spark: SparkSession, tables_dir: str, p: float = 0.01, seed: int = 17) -> DataFrame:
    """Word counts estimated from a Bernoulli sample of the lines (each kept with probability ``p``)."""
    if not 0 < p <= 1:
        raise ValueError("p must be in (0, 1]")
    lines = tables.title_lines(spark, tables_dir).select("line").sample(withReplacement=False, fraction=p, seed=seed)
    counts = tokens.count_words(titles.kept_tokens(spark, tables_dir, drop_empty=True, lines=lines))
    return counts.select("word", (F.col("cnt") / F.lit(p)).cast("double").alias("cnt"))


def word_count_sketch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count-min estimates of every word's count; never below the true count."""
    toks = titles.kept_tokens(spark, tables_dir, drop_empty=True)
    return sketches.count_min_estimates(toks, "word")
