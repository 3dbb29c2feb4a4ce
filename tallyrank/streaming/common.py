"""Stream sources and the idempotent stored-table sink shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.sources.store import CountLog

TITLE_STREAM_SCHEMA = (
    "line_id bigint, source_file string, line_no bigint, line string, "
    "published_at timestamp_ntz, ingested_at timestamp_ntz"
)
LINK_STREAM_SCHEMA = (
    "line_id bigint, source_file string, line_no bigint, line string, "
    "fetched_at timestamp_ntz, ingested_at timestamp_ntz"
)
# Rows later than this after their event time are ignored by the windowed jobs.
LATENESS_LIMIT = "INTERVAL 21 DAYS"


def read_stream(spark: SparkSession, folder: str, schema: str, files_per_batch: int = 7) -> DataFrame:
    """Arriving Parquet files of ``folder``, oldest first, ``files_per_batch`` per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )


def within_lateness(rows: DataFrame, event_col: str) -> DataFrame:
    """Rows with an event time that arrived at most the lateness limit after it."""
    return rows.where(
        F.col(event_col).isNotNull()
        & ((F.col("ingested_at") - F.col(event_col)) <= F.expr(LATENESS_LIMIT))
    )


def add_to_log(
    stream: DataFrame, log: CountLog, count: Callable[[DataFrame], DataFrame], checkpoint: str, window_end: Column | None = None
) -> None:
    """Run ``stream`` over everything available now, adding ``count`` of each micro-batch to ``log``.

    The log commits under the micro-batch id and skips ids it already holds,
    which makes the sink exactly-once across restarts. ``window_end`` says when the window of a count ends. Windows that
    no row within the lateness limit can reach any more, going by the latest arrival, are set aside as
    finished, so the counts that are rewritten cover no more than that limit. An event time far ahead ends no window.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        def finished() -> Column:
            latest = batch.agg(F.max("ingested_at").cast("string")).first()[0]
            return window_end < F.lit(latest).cast("timestamp_ntz") - F.expr(LATENESS_LIMIT)

        log.add(batch_id, count(batch), None if window_end is None else finished)

    (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
