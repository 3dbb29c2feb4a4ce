"""Jobs that keep state in a work folder: two-stage top-n with resume, round trips through
text files, daily incremental merges and an exactly-once ingest.

``work_dir`` is a folder on shared storage owned by the job. Running a job again
with the same ``work_dir`` resumes it: complete, committed output is reused and
committed batches are never applied twice. ``stop_after`` ends a run after that
many newly committed batches, which is how a stop is exercised.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.operators import graph, ranking, tokens
from tallyrank.plans import links, titles
from tallyrank.sources import paths, tables, text_files
from tallyrank.sources.store import ArrivalLog, committed_output

# ---------------------------------------------------------------- two stages


def top_title_words_resume(spark: SparkSession, tables_dir: str, work_dir: str | None = None, n: int = 10) -> DataFrame:
    """Top ``n`` words in two stages: all counts saved as text, then the top read from the saved file."""
    work_dir = work_dir or paths.fresh_dir(spark, "top_title_words_resume")
    ranking.check_n(n)
    saved = committed_output(
        spark,
        f"{work_dir}/word_counts",
        lambda path: text_files.write_pairs(titles.title_word_count(spark, tables_dir), path, "word", "cnt"),
    )
    counts = text_files.read_pairs(spark, saved, "word", "cnt")
    return ranking.top_n(tokens.drop_empty(counts), n, "word")


def top_popular_pages_resume(spark: SparkSession, tables_dir: str, work_dir: str | None = None, n: int = 10) -> DataFrame:
    """Top ``n`` pages in two stages: all in-degrees saved as text, then the top read from them."""
    work_dir = work_dir or paths.fresh_dir(spark, "top_popular_pages_resume")
    ranking.check_n(n)
    saved = committed_output(
        spark,
        f"{work_dir}/in_degrees",
        lambda path: text_files.write_pairs(links.page_in_degree(spark, tables_dir), path, "page_id", "cnt"),
    )
    degrees = text_files.read_pairs(spark, saved, "page_id", "cnt", key_type="bigint")
    return ranking.top_n(degrees, n, "page_id")


# ---------------------------------------------------------------- round trips


def word_counts_round_trip(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Title word counts written as ``word<TAB>cnt`` lines and read back."""
    work_dir = work_dir or paths.fresh_dir(spark, "word_counts_round_trip")
    path = f"{work_dir}/word_counts_text"
    text_files.write_pairs(titles.title_word_count(spark, tables_dir), path, "word", "cnt", sort_within="word")
    return text_files.read_pairs(spark, path, "word", "cnt")


def in_degree_round_trip(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Page in-degrees written as ``page_id<TAB>cnt`` lines and read back as 64-bit integers."""
    work_dir = work_dir or paths.fresh_dir(spark, "in_degree_round_trip")
    path = f"{work_dir}/in_degree_text"
    text_files.write_pairs(links.page_in_degree(spark, tables_dir), path, "page_id", "cnt", sort_within="page_id")
    return text_files.read_pairs(spark, path, "page_id", "cnt", key_type="bigint")


# ---------------------------------------------------------------- daily batches


DAYS_AT_ONCE = 32  # pending days that one plan derives; each is still a commit of its own


def _merge_arrivals(
    rows: DataFrame, log: ArrivalLog, derive: Callable[[DataFrame, list[int]], DataFrame], stop_after: int | None, at_once: int | None = DAYS_AT_ONCE
) -> None:
    """Bring ``log`` up to date with ``rows``, whose column ``ingested_at`` names the arrival day.

    ``derive`` turns the rows of the given pending days into what is stored of them, with ``arrival_day``
    kept. Days are pending when they are new or have more rows than when they were
    committed. They are applied in order, ``at_once`` of them (or all) in one plan, each with its own commit. ``stop_after``
    limits a run to that many days; the next run goes on from there.
    """
    rows = rows.withColumn("arrival_day", F.date_format("ingested_at", "yyyyMMdd").cast("int"))
    counts = {r.arrival_day: r["count"] for r in rows.groupBy("arrival_day").count().collect()}
    pending = log.pending(counts)[:stop_after]
    size = at_once or max(len(pending), 1)
    for at in range(0, len(pending), size):
        units = pending[at : at + size]
        days = sorted(day for unit in units for day in unit)
        # Rows arrive in order, so Parquet row-group statistics skip the days before and after.
        first, last = (F.to_date(F.lit(str(d)), "yyyyMMdd").cast("timestamp_ntz") for d in (days[0], days[-1]))
        chunk = rows.where((F.col("ingested_at") >= first) & (F.col("ingested_at") < last + F.expr("INTERVAL 1 DAY")))
        log.commit(units, counts, derive(chunk.where(F.col("arrival_day").isin(days)), days))


def _summed(key: str) -> Callable[[DataFrame], DataFrame]:
    return lambda rows: rows.groupBy(key).agg(F.sum("cnt").cast("bigint").alias("cnt"))


def incremental_word_count_merge(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, stop_after: int | None = None
) -> DataFrame:
    """A stored word-count table kept current by merging newly arrived days; returns the stored table."""
    work_dir = work_dir or paths.fresh_dir(spark, "incremental_word_count_merge")
    log = ArrivalLog(spark, f"{work_dir}/word_counts", "word string, cnt bigint", _summed("word"))
    stops = titles._stops(spark, tables_dir)

    def derive(arrived: DataFrame, days: list[int]) -> DataFrame:
        toks = tokens.remove_stopwords(tokens.tokenize(arrived, keep=("arrival_day",)), stops)
        return tokens.count_words(toks, keys=("arrival_day", "word"))

    _merge_arrivals(tables.title_lines(spark, tables_dir), log, derive, stop_after)
    return log.current()


def incremental_in_degree_merge(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, stop_after: int | None = None
) -> DataFrame:
    """A stored in-degree table kept current by merging newly arrived days; returns the stored table."""
    work_dir = work_dir or paths.fresh_dir(spark, "incremental_in_degree_merge")
    log = ArrivalLog(spark, f"{work_dir}/in_degree", "page_id bigint, cnt bigint", _summed("page_id"))

    def derive(arrived: DataFrame, days: list[int]) -> DataFrame:
        return graph.in_degree(graph.expand_links(arrived, keep=("arrival_day",)), keys=("arrival_day", "page_id"))

    _merge_arrivals(tables.link_lines(spark, tables_dir), log, derive, stop_after)
    return log.current()


SNAPSHOT_SCHEMA = "page_id bigint, targets array<bigint>, fetched_at timestamp_ntz, ingested_at timestamp_ntz, line_id bigint"


def link_snapshot_upsert(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, stop_after: int | None = None
) -> DataFrame:
    """Current out-links per crawled page, merged one arrival day at a time.

    Each day keeps its newest crawl of every page; the newest of those is the
    current one, so a late-arriving older crawl never replaces a newer one.
    """
    work_dir = work_dir or paths.fresh_dir(spark, "link_snapshot_upsert")
    log = ArrivalLog(spark, f"{work_dir}/snapshot", SNAPSHOT_SCHEMA, links.merge_crawls)

    def derive(arrived: DataFrame, days: list[int]) -> DataFrame:
        crawls = graph.parse_links(arrived, keep=("arrival_day", "line_id", "fetched_at", "ingested_at"))
        return links.merge_crawls(crawls, keys=("arrival_day", "page_id"))

    _merge_arrivals(tables.link_lines(spark, tables_dir), log, derive, stop_after)
    return log.current().select("page_id", "targets", "fetched_at", "line_id")


TITLE_SCHEMA = (
    "line_id bigint, source_file string, line_no bigint, line string, "
    "published_at timestamp_ntz, ingested_at timestamp_ntz"
)


def title_ingest_restart(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, stop_after: int | None = None
) -> DataFrame:
    """Load title lines into a clean table once per line id, one arrival day at a time.

    A day stores only line ids that no other committed day holds.
    """
    work_dir = work_dir or paths.fresh_dir(spark, "title_ingest_restart")
    log = ArrivalLog(spark, f"{work_dir}/title_lines", TITLE_SCHEMA, merge=None)

    def derive(arrived: DataFrame, days: list[int]) -> DataFrame:
        others = sorted({folder for day, (_, folder) in log.days().items() if folder and day not in days})
        return arrived.dropDuplicates(["line_id"]).join(log.stored(others).select("line_id"), "line_id", "left_anti")

    _merge_arrivals(tables.title_lines(spark, tables_dir).select(*tables.TITLE_COLUMNS), log, derive, stop_after, at_once=None)
    return log.current()
