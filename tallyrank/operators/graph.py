"""The link graph: parsed adjacency lines, weighted page rows and in-degrees."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrank.functions import links as links_fn
from tallyrank.functions.links import reject_reason, source_of, targets_of, trimmed_line


def _split_once(lines: DataFrame, keep: Sequence[str], line_col: str = "line") -> DataFrame:
    """``keep...``, the line, and its trimmed text and fields, computed once per row."""
    t = trimmed_line(F.col(line_col))
    return lines.select(*keep, F.col(line_col).alias("_line"), t.alias("_t")).withColumn(
        "_f", F.split(F.col("_t"), " ", -1)
    )


def _reason(split: DataFrame):
    return reject_reason(F.col("_line"), F.col("_t"), F.col("_f"))


def valid_fields(lines: DataFrame, keep: Sequence[str] = (), line_col: str = "line") -> DataFrame:
    """Valid rows as ``keep...`` and ``_f``, the fields of the line."""
    split = _split_once(lines, keep, line_col)
    return split.where(links_fn.is_valid(F.col("_line"), F.col("_t"), F.col("_f"))).select(*keep, "_f")


def rejected_lines(lines: DataFrame, keep: Sequence[str] = ("line_id", "line")) -> DataFrame:
    """Rows whose line does not parse: ``keep...``, ``reason``."""
    extra = [k for k in keep if k != "line"]
    split = _split_once(lines, extra)
    out = split.select(*extra, F.col("_line").alias("line"), _reason(split).alias("reason"))
    return out.where(F.col("reason").isNotNull()).select(*keep, "reason")


def parse_links(lines: DataFrame, keep: Sequence[str] = ("line_id",), on_error: str = "drop") -> DataFrame:
    """Valid rows as ``keep...``, ``page_id``, ``targets`` (array in order, repeats kept).

    ``on_error="drop"`` skips invalid lines; ``on_error="fail"`` makes the job
    fail on the first invalid line, naming its reason.
    """
    if on_error == "fail":
        reason = reject_reason(F.col("line"))
        failure = F.raise_error(F.concat(F.lit("invalid link line ("), reason, F.lit(")")))
        lines = lines.where(F.coalesce(F.when(reason.isNotNull(), failure.cast("boolean")), F.lit(True)))
    elif on_error != "drop":
        raise ValueError("on_error must be 'drop' or 'fail'")
    return valid_fields(lines, keep).select(
        *keep, source_of(F.col("_f")).alias("page_id"), targets_of(F.col("_f")).alias("targets")
    )


def expand_links(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per page mention of every valid line: ``keep...``, ``page_id``, ``weight``.

    The source gets weight 0 and each target occurrence weight 1, so pages that
    nobody links to still appear once summed. Built with a generator over the
    split line (no per-element lambda), which keeps the scan in generated code.
    """
    exploded = valid_fields(lines, keep).select(*keep, F.posexplode("_f").alias("pos", "_field"))
    page = F.when(F.col("pos") == 0, F.replace(F.col("_field"), F.lit(":"), F.lit(""))).otherwise(
        F.col("_field")
    )
    return exploded.select(
        *keep,
        page.cast("bigint").alias("page_id"),
        (F.col("pos") > 0).cast("int").alias("weight"),
    )


def link_pairs(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per target occurrence: ``keep...``, ``page_id`` (source), ``target_id``.

    The source id is computed before the explode, once per line, not per target.
    """
    with_src = valid_fields(lines, keep).select(*keep, source_of(F.col("_f")).alias("page_id"), "_f")
    exploded = with_src.select(*keep, "page_id", F.posexplode("_f").alias("pos", "_field"))
    return exploded.where(F.col("pos") > 0).select(
        *keep, "page_id", F.col("_field").cast("bigint").alias("target_id")
    )


def mention_rows(lines: DataFrame) -> DataFrame:
    """Every row of the table as ``valid``, ``page_id``, ``target_id``, from one scan.

    A valid line gives one row for its source (null target) and one per target
    occurrence; an invalid or null line gives one row with nulls.
    """
    split = _split_once(lines, ())
    flagged = split.select("_f", links_fn.is_valid(F.col("_line"), F.col("_t"), F.col("_f")).alias("valid"))
    pieces = F.when(F.col("valid"), F.col("_f")).otherwise(F.array().cast("array<string>"))
    exploded = flagged.select(
        "valid",
        F.when(F.col("valid"), source_of(F.col("_f"))).alias("page_id"),
        F.posexplode_outer(pieces).alias("pos", "_field"),
    )
    return exploded.select(
        "valid",
        "page_id",
        F.when(F.col("pos") > 0, F.col("_field").cast("bigint")).alias("target_id"),
    )


def in_degree(expanded: DataFrame, keys: Sequence[str] = ("page_id",)) -> DataFrame:
    """Sum of weights per page: every page of the graph with its number of inbound links.

    Map-side partial sums collapse hub pages and re-crawled sources before the shuffle.
    """
    return expanded.groupBy(*keys).agg(F.sum("weight").cast("bigint").alias("cnt"))


def graph_pages(expanded: DataFrame) -> DataFrame:
    """Distinct pages of the graph (sources and targets)."""
    return expanded.select("page_id").distinct()
