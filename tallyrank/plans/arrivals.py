"""Late data: how long rows took to arrive after their event time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.sources import tables

LATE_AFTER_SECONDS = 3600


def _delays(df: DataFrame, source: str, event_col: str) -> DataFrame:
    micros = F.timestamp_diff("MICROSECOND", F.col(event_col), F.col("ingested_at"))
    return df.where(F.col(event_col).isNotNull()).select(
        F.lit(source).alias("source"), F.to_date(event_col).alias("day"), micros.alias("delay_us")
    )


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table and UTC event day: rows, rows later than one hour, longest delay in whole seconds."""
    delays = _delays(tables.title_lines(spark, tables_dir), "title_lines", "published_at").unionByName(
        _delays(tables.link_lines(spark, tables_dir), "link_lines", "fetched_at")
    )
    return delays.groupBy("source", "day").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count(F.when(F.col("delay_us") > LATE_AFTER_SECONDS * 1_000_000, True)).cast("bigint").alias("late_rows"),
        F.floor(F.max("delay_us") / F.lit(1_000_000)).cast("bigint").alias("max_delay_s"),
    )
