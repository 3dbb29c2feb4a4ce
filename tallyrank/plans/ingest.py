"""Reading delivered text files into tables of numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyrank.operators import graph
from tallyrank.sources import text_files


def read_title_files(spark: SparkSession, root: str) -> DataFrame:
    """Every line of the title files under ``root``: ``source_file``, ``line_no``, ``line``."""
    return text_files.read_numbered_lines(spark, root)


def read_link_files(spark: SparkSession, root: str, quarantine_dir: str | None = None) -> DataFrame:
    """Valid adjacency lines of the files under ``root``: ``source_file``, ``line_no``, ``page_id``, ``targets``.

    Invalid lines go to ``quarantine_dir`` (Parquet, with file, line number,
    line and reason) when it is given.
    """
    lines = text_files.read_numbered_lines(spark, root)
    if quarantine_dir is not None:
        graph.rejected_lines(lines, keep=("source_file", "line_no", "line")).write.mode("errorifexists").parquet(
            quarantine_dir
        )
    return graph.parse_links(lines, keep=("source_file", "line_no")).select(
        "source_file", "line_no", "page_id", "targets"
    )
