"""Streaming title jobs: running word counts, top words and windowed counts by publication hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.operators import ranking, tokens
from tallyrank.sources.store import CountLog
from tallyrank.streaming.common import (
    TITLE_STREAM_SCHEMA,
    add_to_log,
    read_stream,
    within_lateness,
)


def word_count_stream(
    spark: SparkSession,
    folder: str,
    stopwords: DataFrame,
    work_dir: str,
    drop_empty: bool = False,
    files_per_batch: int = 7,
) -> DataFrame:
    """Running word counts of the title lines arriving in ``folder``; returns the stored counts.

    Each micro-batch adds its own counts to the stored ones.
    """
    stops = tokens.stop_list(stopwords)

    def count(lines: DataFrame) -> DataFrame:
        toks = tokens.remove_stopwords(tokens.tokenize(lines), stops)
        return tokens.count_words(tokens.drop_empty(toks) if drop_empty else toks)

    log = CountLog(spark, f"{work_dir}/word_counts", "word string")
    add_to_log(read_stream(spark, folder, TITLE_STREAM_SCHEMA, files_per_batch), log, count, f"{work_dir}/checkpoint")
    return log.current()


def top_words_stream(
    spark: SparkSession, folder: str, stopwords: DataFrame, work_dir: str, n: int = 10, files_per_batch: int = 7
) -> DataFrame:
    """The ``n`` most frequent non-empty words over the stream so far."""
    ranking.check_n(n)
    counts = word_count_stream(spark, folder, stopwords, work_dir, drop_empty=True, files_per_batch=files_per_batch)
    return ranking.top_n(counts, n, "word")


def hourly_word_count_stream(
    spark: SparkSession, folder: str, stopwords: DataFrame, work_dir: str, files_per_batch: int = 7
) -> DataFrame:
    """Word counts per UTC hour of publication: ``window_start``, ``word``, ``cnt``.

    Rows more than 21 days late are ignored; every other row counts whenever it
    arrives, also after rows of much later hours.
    """
    stops = tokens.stop_list(stopwords)

    def count(lines: DataFrame) -> DataFrame:
        hours = lines.withColumn("window_start", F.window("published_at", "1 hour").start)
        toks = tokens.remove_stopwords(tokens.tokenize(hours, keep=("window_start",)), stops)
        return tokens.count_words(tokens.drop_empty(toks), keys=("window_start", "word"))

    lines = within_lateness(read_stream(spark, folder, TITLE_STREAM_SCHEMA, files_per_batch), "published_at")
    log = CountLog(spark, f"{work_dir}/hourly", "window_start timestamp_ntz, word string")
    add_to_log(lines, log, count, f"{work_dir}/checkpoint", F.col("window_start") + F.expr("INTERVAL 1 HOUR"))
    return log.current()


def trending_words(hourly: DataFrame, n: int = 5, window_hours: int = 24) -> DataFrame:
    """Top ``n`` words of every ``window_hours``-long window sliding by one hour.

    Built from hourly counts: each hour's count is added to the windows starting
    in the ``window_hours`` hours up to and including it, so the expansion
    happens on aggregated rows rather than on every token.
    """
    ranking.check_n(n)
    starts = hourly.select(
        F.explode(F.sequence(F.lit(0), F.lit(window_hours - 1))).alias("k"), "window_start", "word", "cnt"
    ).select(
        (F.col("window_start") - F.make_dt_interval(hours=F.col("k"))).alias("window_start"), "word", "cnt"
    )
    sums = starts.groupBy("window_start", "word").agg(F.sum("cnt").cast("bigint").alias("cnt"))
    return ranking.top_n_per_group(sums, ["window_start"], n, "word").select("window_start", "word", "cnt", "rank")


def trending_words_stream(
    spark: SparkSession, folder: str, stopwords: DataFrame, work_dir: str, n: int = 5, files_per_batch: int = 7
) -> DataFrame:
    """Top ``n`` words in 24-hour windows sliding by one hour, kept current from the hourly counts."""
    return trending_words(hourly_word_count_stream(spark, folder, stopwords, work_dir, files_per_batch), n)
