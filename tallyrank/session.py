"""A Spark session configured for the jobs' plans."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Adaptive execution re-plans joins and shuffles at run time: it coalesces small
# shuffle partitions, and splits skewed join partitions (hub pages joined on
# their id in the iterative graph jobs). Timestamps are UTC wall-clock values.
RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(app: str = "tallyrank", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with the recommended settings; ``conf`` overrides or adds settings.

    Jobs that keep state also need ``spark.checkpoint.dir`` on shared storage.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
