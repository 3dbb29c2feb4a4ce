"""Intermediate results, and the number of tasks to deal rows to."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyrank.sources.scratch import saved

__all__ = ["partitions", "saved"]


def partitions(df: DataFrame) -> int:
    """The session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
