"""The largest set of pages that all reach each other, and where the other pages lie from it."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.operators.iterative import bucketed_by_source, drop_table
from tallyrank.sources import paths
from tallyrank.sources.scratch import saved


def reached(edges: DataFrame, starts: DataFrame) -> DataFrame:
    """Pages that ``starts`` (``page_id``) reach along the links, with ``way`` 'out', and those that reach them, with 'in'.

    Both searches go on together, one link a round. Each round's pages are written once and only added to the others.
    The links are stored by their page, so that a round moves only the newest pages and what they link to.
    """
    spark = edges.sparkSession
    root = paths.fresh_dir(spark, "reached")
    either = F.array(F.struct("src", "dst", F.lit("out").alias("way")), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"), F.lit("in").alias("way")))
    both = bucketed_by_source(edges.select(F.inline(either)), "links_both_ways")
    step = starts.select("page_id", F.explode(F.array(F.lit("out"), F.lit("in"))).alias("way"))
    rounds: list[str] = []
    for i in count():
        rounds.append(f"{root}/{i}")
        step.write.parquet(rounds[-1])
        newest = spark.read.schema(step.schema).parquet(rounds[-1])
        known = spark.read.schema(step.schema).parquet(*rounds)
        if newest.isEmpty():
            drop_table(known, both.name)
            return known
        step = both.fan_out(newest.withColumnRenamed("page_id", "src")).join(both.table, ["src", "salt", "way"]).select(F.col("dst").alias("page_id"), "way").distinct()
        step = step.join(known, ["page_id", "way"], "left_anti")


def largest_core(pages: DataFrame, edges: DataFrame) -> DataFrame:
    """What :func:`reached` finds from a page of the largest set of pages that all reach each other.

    Of equally large sets, it is the one with the smallest page.

    The pages that a page reaches and is reached from are its core. Any other core lies wholly among the pages that it only
    reaches, only is reached from, or neither. So each of these parts is searched in the same way, all at once, unless it is
    too small to hold a larger core. Most graphs have one very large core, which the first round finds.
    """
    size, page = 1, pages.agg(F.min("page_id")).first()[0]
    least, ways_of_all = page, None
    parts, inside = pages.select("page_id", F.lit(0).cast("bigint").alias("part")), edges
    for i in count():
        if i:
            ends = [parts.select(F.col("page_id").alias(end), F.col("part").alias(f"{end}_part")) for end in ("src", "dst")]
            inside = inside.join(ends[0], "src").join(ends[1], "dst").where("src_part = dst_part").select("src", "dst")
            inside = saved(inside, "links_inside_parts")
        # A page without links both ways inside its part is a core of its own.
        links = [inside.groupBy(F.col(end).alias("page_id")).agg(F.count(F.lit(1)).alias(end)) for end in ("src", "dst")]
        parts = saved(parts.join(links[0], "page_id").join(links[1], "page_id"), "parts_of_graph")
        centre = F.max_by("page_id", F.struct(F.least("src", "dst"), "page_id")).alias("centre")
        centres = parts.groupBy("part").agg(F.count(F.lit(1)).alias("size"), centre).where(F.col("size") >= max(size, 2))
        centres = saved(centres, "centres_of_parts")
        if centres.isEmpty():
            return reached(edges, pages.where(F.col("page_id") == F.lit(page))) if ways_of_all is None else ways_of_all
        found = reached(inside, centres.select(F.col("centre").alias("page_id")))
        ways = found.groupBy("page_id").agg(F.sort_array(F.collect_set("way")).alias("ways"))
        parts = parts.join(centres, "part").join(ways, "page_id", "left").select("page_id", "part", "centre", F.coalesce(F.size("ways"), F.lit(0)).alias("n"), "ways")
        parts = saved(parts, "parts_searched")
        cores = parts.where("n = 2").groupBy("part", "centre").agg(F.count(F.lit(1)).alias("size"), F.min("page_id").alias("least"))
        best = cores.orderBy(F.desc("size"), "least").first()
        if (best["size"], -best["least"]) > (size, -least):
            size, least, page = best["size"], best["least"], best["centre"]
            ways_of_all = None if i else found  # later rounds search only parts of the graph
        parts = parts.where("n < 2").select("page_id", F.xxhash64("part", "ways").alias("part"))


def core_regions(pages: DataFrame, edges: DataFrame) -> DataFrame:
    """``page_id`` and ``region`` of every page: 'core', 'in' (reaches the core), 'out' (the core reaches it) or 'apart'."""
    pages = saved(pages.select("page_id"), "pages")
    ways = largest_core(pages, edges.where("src <> dst").select("src", "dst")).groupBy("page_id").agg(F.count(F.lit(1)).alias("n"), F.min("way").alias("way"))
    region = F.when(F.col("n") == 2, "core").otherwise(F.coalesce("way", F.lit("apart")))
    return pages.join(ways, "page_id", "left").select("page_id", region.alias("region"))
