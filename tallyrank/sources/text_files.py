"""Delivered text files and tab-separated count files.

Lines end at LF only, so a CR before the LF stays part of the line. Line numbers
are computed without funnelling a file through one task: every split of a file
numbers its own lines, and a small per-split table of line counts gives each
split its offset within the file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LINE_SCHEMA = "value string"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of every file under ``path``: ``line``.

    Read with an explicit one-column string schema, splitting at LF only.
    """
    return (
        spark.read.schema(LINE_SCHEMA)
        .option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .text(path)
        .withColumnRenamed("value", "line")
    )


def read_numbered_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the files under ``root`` with ``source_file`` and 1-based ``line_no``.

    ``source_file`` is the file's path relative to ``root``.
    """
    raw = (
        spark.read.schema(LINE_SCHEMA)
        .option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .text(root)
        .select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("rid"),
        )
    )
    blocks = raw.groupBy("file_path", "block_start").agg(
        F.count(F.lit(1)).alias("block_lines"), F.min("rid").alias("first_rid")
    )
    in_file = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = blocks.withColumn(
        "lines_before", F.coalesce(F.sum("block_lines").over(in_file), F.lit(0))
    ).drop("block_lines")
    numbered = raw.join(offsets, ["file_path", "block_start"]).select(
        "file_path",
        (F.col("lines_before") + F.col("rid") - F.col("first_rid") + 1).alias("line_no"),
        "line",
    )
    prefix = qualified_path(spark, root) + "/"
    # In a file's URI only %-sequences are encoded; a plus sign stands for itself.
    decoded = F.url_decode(F.replace(F.col("file_path"), F.lit("+"), F.lit("%2B")))
    rel = decoded.substr(F.instr(decoded, prefix) + len(prefix), F.lit(2**31 - 1))
    return numbered.select(rel.alias("source_file"), F.col("line_no").cast("bigint"), "line")


def qualified_path(spark: SparkSession, path: str) -> str:
    """The path component of ``path`` once qualified by its file system."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.makeQualified(jpath).toUri().getPath()).rstrip("/")


def write_pairs(df: DataFrame, path: str, key: str, value: str, sort_within: str | None = None) -> None:
    """Write ``key<TAB>value`` lines, no quoting or escaping; fails if ``path`` exists.

    ``sort_within`` orders the lines inside each output file.
    """
    out = df.select(key, value)
    if sort_within is not None:
        out = out.sortWithinPartitions(sort_within)
    (
        out.select(F.concat_ws("\t", F.col(key).cast("string"), F.col(value).cast("string")).alias("value"))
        .write.mode("errorifexists")
        .option("lineSep", "\n")
        .text(path)
    )


def write_ordered_pairs(df: DataFrame, path: str, key: str, value: str, order: list) -> None:
    """Write ``key<TAB>value`` lines in ``order`` over all files, taken by name; a small result gives one file."""
    (
        df.orderBy(*order)
        .select(F.concat_ws("\t", F.col(key).cast("string"), F.col(value).cast("string")).alias("value"))
        .write.mode("errorifexists")
        .option("lineSep", "\n")
        .text(path)
    )


def write_keys(df: DataFrame, path: str, key: str) -> None:
    """Write one key per line, ascending within each file; fails if ``path`` exists."""
    (
        df.select(key)
        .sortWithinPartitions(key)
        .select(F.col(key).cast("string").alias("value"))
        .write.mode("errorifexists")
        .option("lineSep", "\n")
        .text(path)
    )


def read_pairs(spark: SparkSession, path: str, key: str, value: str, key_type: str = "string") -> DataFrame:
    """Read ``key<TAB>value`` lines, splitting each line at its last tab: a key may hold tabs, a number does not."""
    number = F.substring_index("line", "\t", -1)
    return read_lines(spark, path).select(
        F.col("line").substr(F.lit(1), F.length("line") - F.length(number) - 1).cast(key_type).alias(key),
        number.cast("bigint").alias(value),
    )


def read_keys(spark: SparkSession, path: str, key: str, key_type: str = "bigint") -> DataFrame:
    return read_lines(spark, path).select(F.col("line").cast(key_type).alias(key))


def read_list(spark: SparkSession, path: str, col: str = "value") -> DataFrame:
    """A side list (stop words, league members) from text: one entry per line, as written.

    Entries are neither trimmed nor case-folded; blank lines are kept here and
    dropped by the jobs that apply the list.
    """
    return read_lines(spark, path).withColumnRenamed("line", col)
