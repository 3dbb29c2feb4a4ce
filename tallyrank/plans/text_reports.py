"""The title and link reports straight from text files, without any tables.

All inputs are paths of text files or folders of them. A line ends at LF, CR LF or
a lone CR.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.functions.league import entry_page
from tallyrank.functions.stats import integer_stats
from tallyrank.functions.text import lower_word
from tallyrank.operators import graph, ranking, tokens
from tallyrank.operators.joins import broadcast_if_bounded
from tallyrank.sources import paths, text_files


def _lines(spark: SparkSession, path: str, name: str = "line") -> DataFrame:
    return spark.read.schema("value string").text(path).withColumnRenamed("value", name)


TITLE_REPORTS = ("words", "top", "stats")
LINK_REPORTS = ("orphans", "top", "league")


def _check_reports(reports: Sequence[str], known: Sequence[str]) -> None:
    if not reports or set(reports) - set(known):
        raise ValueError(f"reports must be some of {', '.join(known)}, got {reports!r}")


def title_reports(
    spark: SparkSession,
    titles: str,
    stopwords: str,
    delimiters: str,
    out_dir: str | None = None,
    n: int = 10,
    reports: Sequence[str] = TITLE_REPORTS,
) -> DataFrame:
    """Word counts, the ``n`` most frequent words, and integer statistics of their counts.

    Titles are split at every character of the delimiter file; an empty file leaves them whole. Each of the
    ``reports`` asked for is written as ``key<TAB>value`` text under ``out_dir``, in a folder of its name: ``words``,
    ``top`` (ascending count) and ``stats``. They are returned as ``report``, ``key``, ``value``.
    """
    out_dir = out_dir or paths.fresh_dir(spark, "title_reports")
    ranking.check_n(n)
    _check_reports(reports, TITLE_REPORTS)
    chars = "".join(sorted({c for row in _lines(spark, delimiters).distinct().collect() for c in row.line}))
    lines = _lines(spark, titles)
    toks = tokens.tokenize(lines, chars=chars) if chars else lines.select(lower_word(F.col("line")).alias("word"))
    counts = tokens.count_words(tokens.remove_stopwords(toks, tokens.stop_list(_lines(spark, stopwords, "word"))))
    found = []
    if "words" in reports:
        text_files.write_pairs(counts, f"{out_dir}/words", "word", "cnt", sort_within="word")
        counts = text_files.read_pairs(spark, f"{out_dir}/words", "word", "cnt")
        found.append(counts.select(F.lit("words").alias("report"), F.col("word").alias("key"), F.col("cnt").alias("value")))
    top = ranking.top_n(tokens.drop_empty(counts), n, "word")
    if "top" in reports:
        text_files.write_ordered_pairs(top, f"{out_dir}/top", "word", "cnt", ["cnt", "word"])
        top = text_files.read_pairs(spark, f"{out_dir}/top", "word", "cnt")
        found.append(top.select(F.lit("top").alias("report"), F.col("word").alias("key"), F.col("cnt").alias("value")))
    if "stats" in reports:
        stats = integer_stats(top)
        text_files.write_ordered_pairs(stats, f"{out_dir}/stats", "stat", "value", ["ord"])
        found.append(stats.select(F.lit("stats").alias("report"), F.col("stat").alias("key"), "value"))
    return reduce(DataFrame.unionByName, found)


def link_reports(
    spark: SparkSession, links: str, league: str | None, out_dir: str | None = None, n: int = 10, reports: Sequence[str] = LINK_REPORTS
) -> DataFrame:
    """Pages that nobody links to, the ``n`` most linked pages, and the ranks of a league's pages.

    Each of the ``reports`` asked for is written under ``out_dir``: ``orphans`` (one page id per line), ``top`` and ``league``
    (``page_id<TAB>value``, ascending by value); the rejected lines go with their reason to the table ``quarantine``. They are
    returned as ``report``, ``page_id``, ``value``; orphans have no value. Only the report ``league`` needs a ``league`` file.
    """
    out_dir = out_dir or paths.fresh_dir(spark, "link_reports")
    ranking.check_n(n)
    _check_reports(reports, LINK_REPORTS)
    lines = _lines(spark, links)
    graph.rejected_lines(lines, keep=("line",)).write.parquet(f"{out_dir}/quarantine")
    graph.in_degree(graph.expand_links(lines)).write.parquet(f"{out_dir}/in_degree")
    degrees = spark.read.parquet(f"{out_dir}/in_degree")
    found = []
    if "orphans" in reports:
        text_files.write_keys(degrees.where("cnt = 0"), f"{out_dir}/orphans", "page_id")
        orphans = text_files.read_keys(spark, f"{out_dir}/orphans", "page_id")
        found.append(orphans.select(F.lit("orphans").alias("report"), "page_id", F.lit(None).cast("bigint").alias("value")))
    if "top" in reports:
        text_files.write_ordered_pairs(ranking.top_n(degrees, n, "page_id"), f"{out_dir}/top", "page_id", "cnt", ["cnt", "page_id"])
    if "league" in reports:
        members = _lines(spark, league, "entry").select(entry_page(F.col("entry")).alias("page_id")).where("page_id is not null")
        ranks = ranking.rank_by_smaller(degrees.join(broadcast_if_bounded(members.distinct()), "page_id"), "cnt")
        text_files.write_ordered_pairs(ranks, f"{out_dir}/league", "page_id", "rank", ["rank", "page_id"])
    for report in ("top", "league"):
        if report in reports:
            rows = text_files.read_pairs(spark, f"{out_dir}/{report}", "page_id", "value", key_type="bigint")
            found.append(rows.select(F.lit(report).alias("report"), "page_id", "value"))
    return reduce(DataFrame.unionByName, found)
