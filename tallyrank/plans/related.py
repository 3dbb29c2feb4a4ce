"""Pages to suggest beside a page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyrank.operators.cocitation import cited_together
from tallyrank.operators.ranking import check_n
from tallyrank.plans.links import latest_crawls
from tallyrank.sources import tables


def related_pages(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` pages most often linked alongside each page: ``page_id``, ``related_id``, ``together``, ``similarity``, ``rank``.

    Each source counts with its latest crawl. ``together`` is the number of sources that link to both, two at least;
    ``similarity`` is their share of the sources that link to either. Ties go to the greater ``together``, then the smaller id.
    """
    check_n(n)
    pages = F.array_remove(F.array_distinct("targets"), F.col("page_id"))
    pairs = cited_together(latest_crawls(tables.link_lines(spark, tables_dir)).select(F.col("page_id").alias("source"), pages.alias("pages")))
    either = F.col("cited_a") + F.col("cited_b") - F.col("together")
    both_ways = F.array(*[F.struct(F.col(x).alias("page_id"), F.col(y).alias("related_id")) for x, y in ("ab", "ba")])
    rows = pairs.select("together", (F.col("together") / either).alias("similarity"), F.inline(both_ways))
    # Each task cuts its pages to n rows before the shuffle, so a page related to very many others is no burden.
    best = Window.partitionBy("page_id").orderBy(F.desc("similarity"), F.desc("together"), "related_id")
    ranked = rows.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
    return ranked.select("page_id", "related_id", "together", "similarity", "rank")
