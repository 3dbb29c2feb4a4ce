"""Link jobs over time: when links appeared and vanished, mutual links, and league ranks as of each day.

A crawl is a source page at one ``fetched_at``; it holds the targets of all its valid lines. Rows
without ``fetched_at`` are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyrank.operators import graph, ranking
from tallyrank.operators.joins import broadcast_if_bounded
from tallyrank.operators.ordering import numbered, unbroken_runs
from tallyrank.plans.links import league_members
from tallyrank.sources import tables
from tallyrank.sources.scratch import saved


def _dated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.link_lines(spark, tables_dir).where("fetched_at is not null")


def _crawls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``page_id``, ``fetched_at`` and ``targets`` of every valid line, each target once."""
    crawls = graph.parse_links(_dated(spark, tables_dir), keep=("fetched_at",))
    return saved(crawls.select("page_id", "fetched_at", F.array_distinct("targets").alias("targets")), "crawls")


def _history(crawls: DataFrame, held: DataFrame) -> DataFrame:
    """The history of the links in ``held`` (``page_id``, ``fetched_at``, ``target_id``), as :func:`link_history` has it."""
    times = numbered(crawls.select("page_id", "fetched_at").distinct(), "page_id", "fetched_at")
    following = times.select("page_id", (F.col("place") - 1).alias("place"), F.col("fetched_at").alias("next_at"))
    times = times.join(following, ["page_id", "place"], "left")
    runs = unbroken_runs(
        held.distinct().join(times, ["page_id", "fetched_at"]),
        ["page_id", "target_id"],
        first={"valid_from": F.col("fetched_at")},
        last={"valid_to": F.col("next_at")},
    )
    return runs.select("page_id", "target_id", "valid_from", "valid_to", F.col("length").cast("bigint").alias("crawls"))


def link_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each link was there: ``page_id``, ``target_id``, ``valid_from``, ``valid_to``, ``crawls``.

    One row per longest run of successive crawls of a page that hold the target. The link counts as gone
    from the next crawl on, which is ``valid_to`` (null if there is none). Crawls are
    numbered over all pages, so that a page that is crawled very often takes many tasks.
    """
    crawls = _crawls(spark, tables_dir)
    return _history(crawls, crawls.select("page_id", "fetched_at", F.explode("targets").alias("target_id")))


def links_both_ways(held: DataFrame) -> DataFrame:
    """Those rows of ``held`` (``page_id``, ``fetched_at``, ``target_id``) whose target links back in some crawl; no page to itself."""
    ways = held.where("page_id <> target_id").select(
        F.least("page_id", "target_id").alias("a"), F.greatest("page_id", "target_id").alias("b"), (F.col("page_id") < F.col("target_id")).alias("up"), "fetched_at"
    )
    pair = Window.partitionBy("a", "b")
    both = ways.withColumn("both", F.min("up").over(pair) != F.max("up").over(pair)).where("both")
    return both.select(F.when(F.col("up"), F.col("a")).otherwise(F.col("b")).alias("page_id"), "fetched_at", F.when(F.col("up"), F.col("b")).otherwise(F.col("a")).alias("target_id"))


def mutual_link_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which two pages linked to each other: ``page_a`` (the smaller id), ``page_b``, ``linked_from``, ``linked_until``.

    Most links are never returned, so only those that are get a history. The periods of both directions are
    merged as one sequence of beginnings and ends, so their number, not their length nor the
    number of overlaps, decides the work. ``linked_until`` is null while both links hold.
    """
    crawls = _crawls(spark, tables_dir)
    held = links_both_ways(crawls.select("page_id", "fetched_at", F.explode("targets").alias("target_id")))
    runs = _history(crawls, saved(held, "links_both_ways"))
    changes = runs.select(
        F.least("page_id", "target_id").alias("page_a"),
        F.greatest("page_id", "target_id").alias("page_b"),
        F.inline(F.array(
            F.struct(F.col("valid_from").alias("at"), F.lit(1).alias("change")),
            F.struct(F.col("valid_to").alias("at"), F.lit(-1).alias("change")),
        )),
    ).where("at is not null")
    changes = changes.groupBy("page_a", "page_b", "at").agg(F.sum("change").alias("change"))
    pair = Window.partitionBy("page_a", "page_b").orderBy("at")
    held = changes.select(
        "page_a", "page_b", F.col("at").alias("linked_from"), F.lead("at").over(pair).alias("linked_until"), F.sum("change").over(pair).alias("links")
    )
    return held.where("links = 2").drop("links")


def league_rank_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """League ranks as of each crawl day: ``day``, ``league``, ``page_id``, ``cnt``, ``rank``.

    ``cnt`` is the number of links to the page among all lines fetched until then, ``rank`` how many members of the
    league had fewer. The graph is counted once, by day; totals run over the days on which a member's
    count changes and are carried forward to the crawl days between them.
    """
    members = league_members(spark, tables_dir, None)
    ids = members.select("page_id", F.lit(True).alias("member")).distinct()
    lines = _dated(spark, tables_dir).select(F.to_date("fetched_at").alias("day"), "line")
    mentions = graph.expand_links(lines, keep=("day",)).join(broadcast_if_bounded(ids), "page_id", "left")
    member = F.when(F.col("member"), F.col("page_id"))
    changes = saved(mentions.groupBy("day", member.alias("page_id")).agg(F.sum("weight").alias("more")), "league_changes")
    days = changes.select("day").distinct().withColumn("no", F.row_number().over(Window.orderBy("day")))  # one row a day
    page = Window.partitionBy("page_id").orderBy("no")
    last = days.agg(F.max("no")).first()[0] or 0
    totals = (
        changes.where("page_id is not null")
        .join(F.broadcast(days), "day")
        .select("page_id", "no", F.sum("more").over(page).alias("cnt"), (F.coalesce(F.lead("no").over(page) - 1, F.lit(last))).alias("until"))
        .select("page_id", "cnt", F.explode(F.sequence("no", "until")).alias("no"))
        .join(F.broadcast(days), "no")
    )
    ranked = ranking.rank_by_smaller(totals.join(broadcast_if_bounded(members), "page_id"), "cnt", ["day", "league"], small=False)
    return ranked.select("day", "league", "page_id", F.col("cnt").cast("bigint"), F.col("rank").cast("bigint"))
