"""Streaming link jobs: running in-degrees with quarantine, orphans, league ranks,
daily windowed in-degrees and an exactly-once parsed ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.operators import graph, ranking
from tallyrank.operators.joins import broadcast_if_bounded
from tallyrank.sources.store import BatchLog, CountLog
from tallyrank.streaming.common import (
    LINK_STREAM_SCHEMA,
    add_to_log,
    read_stream,
    within_lateness,
)

QUARANTINE_SCHEMA = "line_id bigint, line string, reason string"
SESSION_SCHEMA = "page_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, crawls bigint"
PARSED_SCHEMA = "line_id bigint, page_id bigint, targets array<bigint>, fetched_at timestamp_ntz"


def in_degree_stream(spark: SparkSession, folder: str, work_dir: str, files_per_batch: int = 7) -> DataFrame:
    """Running in-degree of every page as crawl lines arrive; returns the stored table.

    Each micro-batch quarantines its invalid lines and adds its in-degree
    contributions to the stored table; both writes are keyed by the batch id.
    """
    log = CountLog(spark, f"{work_dir}/in_degree", "page_id bigint")
    quarantine = BatchLog(spark, f"{work_dir}/quarantine", QUARANTINE_SCHEMA)

    def sink(batch: DataFrame, batch_id: int) -> None:
        if log.is_committed(batch_id):
            return
        batch.persist()
        quarantine.append(batch_id, graph.rejected_lines(batch))
        log.add(batch_id, graph.in_degree(graph.expand_links(batch)))
        batch.unpersist()

    lines = read_stream(spark, folder, LINK_STREAM_SCHEMA, files_per_batch).select("line_id", "line")
    (
        lines.writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return log.current()


def orphans_of(in_degree: DataFrame) -> DataFrame:
    """Pages whose stored in-degree is 0; a page leaves once a link to it is merged."""
    return in_degree.where(F.col("cnt") == 0).select("page_id")


def league_ranks_of(in_degree: DataFrame, members: DataFrame) -> DataFrame:
    """Competition ranks of league members against the stored in-degrees."""
    joined = in_degree.join(broadcast_if_bounded(members.select("page_id").distinct()), "page_id")
    return ranking.rank_by_smaller(joined, "cnt").select("page_id", F.col("rank").cast("bigint"))


def daily_in_degree_stream(spark: SparkSession, folder: str, work_dir: str, files_per_batch: int = 7) -> DataFrame:
    """Links received per page per UTC crawl day: ``day``, ``page_id``, ``cnt``.

    Rows without a crawl time or more than 21 days late are ignored.
    """

    def count(lines: DataFrame) -> DataFrame:
        pairs = graph.link_pairs(lines.withColumn("day", F.to_date("fetched_at")), keep=("day",))
        return pairs.groupBy("day", F.col("target_id").alias("page_id")).agg(F.count(F.lit(1)).alias("cnt"))

    lines = within_lateness(read_stream(spark, folder, LINK_STREAM_SCHEMA, files_per_batch), "fetched_at")
    log = CountLog(spark, f"{work_dir}/daily", "day date, page_id bigint")
    add_to_log(lines, log, count, f"{work_dir}/checkpoint", F.date_add("day", 1).cast("timestamp_ntz"))
    return log.current()


def parsed_ingest_stream(spark: SparkSession, folder: str, work_dir: str, files_per_batch: int = 7) -> DataFrame:
    """Parse arriving crawl lines into a table once per line id; invalid lines go to quarantine.

    The stream's state holds the line ids seen so far, valid or not, spread by hash; a micro-batch looks up
    only its own. It writes both outputs under its batch id and commits
    them; a replayed batch finds its commit and writes nothing.
    """
    parsed = BatchLog(spark, f"{work_dir}/parsed", PARSED_SCHEMA)
    quarantine = BatchLog(spark, f"{work_dir}/quarantine", QUARANTINE_SCHEMA)

    def sink(batch: DataFrame, batch_id: int) -> None:
        if parsed.is_committed(batch_id):
            return
        batch.persist()
        quarantine.append(batch_id, graph.rejected_lines(batch))
        parsed.append(batch_id, graph.parse_links(batch, keep=("line_id", "fetched_at")).select(
            "line_id", "page_id", "targets", "fetched_at"
        ))
        batch.unpersist()

    lines = read_stream(spark, folder, LINK_STREAM_SCHEMA, files_per_batch).select("line_id", "line", "fetched_at")
    (
        lines.dropDuplicates(["line_id"])
        .writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return parsed.rows()


def crawl_session_stream(
    spark: SparkSession, folder: str, work_dir: str, gap: str = "6 hours", files_per_batch: int = 7
) -> DataFrame:
    """Sessions of each page's crawls: ``page_id``, ``session_start``, ``session_end``, ``crawls``.

    Crawls at most ``gap`` apart belong together; a late one may join two sessions. A crawl is a page at one
    ``fetched_at`` and counts once. Rows without a crawl time or more than 21 days late are ignored. Open sessions are
    kept in the stream's state. Once no row within the lateness limit can change a session, it is stored and its
    state dropped; so the newest sessions appear as later crawls of any page come in.
    """
    lines = within_lateness(read_stream(spark, folder, LINK_STREAM_SCHEMA, files_per_batch), "fetched_at")
    crawls = graph.parse_links(lines, keep=("fetched_at",)).select("page_id", F.col("fetched_at").cast("timestamp").alias("at"))
    crawls = crawls.withWatermark("at", "21 days").dropDuplicates(["page_id", "at"])
    sessions = crawls.groupBy("page_id", F.session_window("at", gap)).agg(
        F.min("at").cast("timestamp_ntz").alias("session_start"),
        F.max("at").cast("timestamp_ntz").alias("session_end"),
        F.count(F.lit(1)).alias("crawls"),
    )
    closed = BatchLog(spark, f"{work_dir}/sessions", SESSION_SCHEMA)
    (
        sessions.drop("session_window")
        .writeStream.foreachBatch(lambda batch, batch_id: closed.append(batch_id, batch) and None)
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return closed.rows()


def quarantined_lines(spark: SparkSession, work_dir: str) -> DataFrame:
    return BatchLog(spark, f"{work_dir}/quarantine", QUARANTINE_SCHEMA).rows()
