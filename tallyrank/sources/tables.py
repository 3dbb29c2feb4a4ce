"""Loading the input tables of a folder (one Parquet dataset per table name)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TITLE_COLUMNS = ("line_id", "source_file", "line_no", "line", "published_at", "ingested_at")
LINK_COLUMNS = ("line_id", "source_file", "line_no", "line", "fetched_at", "ingested_at")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` of ``tables_dir``; columns are pruned by the plans that use it."""
    return spark.read.parquet(table_path(tables_dir, name))


def title_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "title_lines")


def link_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "link_lines")


def stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "stopwords")


def delimiter_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "delimiter_sets")


def league_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "league_entries")
