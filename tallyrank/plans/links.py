"""Link-graph jobs: in-degrees, orphans, most linked pages, league ranks and graph profiles.

Every job reads ``link_lines`` from ``tables_dir``. Each non-null valid line is
one crawl of its source page; its targets are links, repeats and self-links
included, and repeated rows count again. Invalid lines are skipped (and can be
quarantined with :func:`link_quarantine`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyrank.functions.league import entry_page
from tallyrank.operators import graph, ranking
from tallyrank.operators.joins import broadcast_if_bounded
from tallyrank.sources import paths, tables, text_files

DEFAULT_LEAGUE = "tiny"
TEXT_PER_TASK = 4 * 1024 * 1024  # bytes of link lines whose links one task counts by day and page


def _links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.link_lines(spark, tables_dir)


def link_lines_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows as ``line_id``, ``page_id``, ``targets``."""
    return graph.parse_links(_links(spark, tables_dir), keep=("line_id",))


def link_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected rows with the first reason that applies: ``line_id``, ``line``, ``reason``."""
    return graph.rejected_lines(_links(spark, tables_dir))


def expand_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted page rows: 0 for each source, 1 for each target occurrence."""
    return graph.expand_links(_links(spark, tables_dir))


def page_in_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-degree of every page, zero included: ``page_id``, ``cnt``."""
    return graph.in_degree(graph.expand_links(_links(spark, tables_dir)))


def write_with_quarantine(spark: SparkSession, tables_dir: str, quarantine_dir: str) -> None:
    """Write the rejected lines (``line_id``, ``line``, ``reason``) as a Parquet table."""
    link_quarantine(spark, tables_dir).write.mode("errorifexists").parquet(quarantine_dir)


def quarantine_link_lines(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Set rejected lines aside in a quarantine table and return that table."""
    quarantine_dir = quarantine_dir or paths.fresh_dir(spark, "link_quarantine")
    write_with_quarantine(spark, tables_dir, quarantine_dir)
    return spark.read.parquet(quarantine_dir)


def orphan_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages nobody links to: ``page_id``."""
    return page_in_degree(spark, tables_dir).where(F.col("cnt") == 0).select("page_id")


def write_orphan_pages(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, quarantine_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid lines, then write orphan ids one per line, ascending within each file."""
    out_dir = out_dir or paths.fresh_dir(spark, "orphan_pages")
    quarantine_dir = quarantine_dir or f"{out_dir}_quarantine"
    write_with_quarantine(spark, tables_dir, quarantine_dir)
    text_files.write_keys(orphan_pages(spark, tables_dir), out_dir, "page_id")
    return text_files.read_keys(spark, out_dir, "page_id")


def top_popular_pages(spark: SparkSession, tables_dir: str, n: int = 10, compat: bool = False) -> DataFrame:
    """The ``n`` most linked pages (larger id wins ties), in ascending count order."""
    ranking.check_n(n)
    return ranking.top_n(page_in_degree(spark, tables_dir), n, "page_id", compat=compat)


def write_top_popular_pages(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, quarantine_dir: str | None = None, n: int = 10
) -> DataFrame:
    """Quarantine invalid lines, then write ``page_id<TAB>cnt`` lines in ascending count order."""
    out_dir = out_dir or paths.fresh_dir(spark, "top_popular_pages")
    quarantine_dir = quarantine_dir or f"{out_dir}_quarantine"
    ranking.check_n(n)
    write_with_quarantine(spark, tables_dir, quarantine_dir)
    top = top_popular_pages(spark, tables_dir, n)
    text_files.write_ordered_pairs(top, out_dir, "page_id", "cnt", ["cnt", "page_id"])
    return text_files.read_pairs(spark, out_dir, "page_id", "cnt", key_type="bigint")


def league_members(spark: SparkSession, tables_dir: str, league: str | None = DEFAULT_LEAGUE) -> DataFrame:
    """Usable league entries once each: ``league``, ``page_id`` (graph membership not yet checked)."""
    entries = tables.league_entries(spark, tables_dir)
    if league is not None:
        entries = entries.where(F.col("league") == league)
    return (
        entries.select("league", entry_page(F.col("entry")).alias("page_id"))
        .where(F.col("page_id").isNotNull())
        .distinct()
    )


def _member_degrees(spark: SparkSession, tables_dir: str, league: str | None) -> DataFrame:
    """Members that are pages of the graph, with their in-degree over the whole graph."""
    members = league_members(spark, tables_dir, league)
    # Only mentions of members are counted; a link counts whoever its source is.
    ids = broadcast_if_bounded(members.select("page_id").distinct())
    mentions = graph.expand_links(_links(spark, tables_dir)).join(ids, "page_id", "left_semi")
    return graph.in_degree(mentions).join(broadcast_if_bounded(members), "page_id")


def league_in_degrees(spark: SparkSession, tables_dir: str, league: str = DEFAULT_LEAGUE) -> DataFrame:
    """In-degree of each member of ``league``: ``page_id``, ``cnt``."""
    return _member_degrees(spark, tables_dir, league).select("page_id", "cnt")


def popularity_league(spark: SparkSession, tables_dir: str, league: str = DEFAULT_LEAGUE, compat: bool = False) -> DataFrame:
    """Rank of each member: how many members have strictly fewer inbound links."""
    ranked = ranking.rank_by_smaller(
        _member_degrees(spark, tables_dir, league), "cnt", ["league"], distinct_out="distinct_values"
    )
    if compat:
        ranked = ranking.compat_league_ranks(ranked)
    return ranked.select("page_id", F.col("rank").cast("bigint"))


def write_popularity_league(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, league: str = DEFAULT_LEAGUE
) -> DataFrame:
    """Write ``page_id<TAB>rank`` lines in ascending rank, then page id."""
    out_dir = out_dir or paths.fresh_dir(spark, "popularity_league")
    ranks = popularity_league(spark, tables_dir, league)
    text_files.write_ordered_pairs(ranks, out_dir, "page_id", "rank", ["rank", "page_id"])
    return text_files.read_pairs(spark, out_dir, "page_id", "rank", key_type="bigint")


def popularity_league_all_leagues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks for every league at once, each league ranked within itself."""
    ranked = ranking.rank_by_smaller(_member_degrees(spark, tables_dir, None), "cnt", ["league"])
    return ranked.select("league", "page_id", F.col("rank").cast("bigint"))


def league_distinct_in_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per league name: usable members and distinct in-degrees among them (0 and 0 if none)."""
    names = tables.league_entries(spark, tables_dir).select("league").distinct()
    per = _member_degrees(spark, tables_dir, None).groupBy("league").agg(
        F.count(F.lit(1)).alias("members"), F.count_distinct("cnt").alias("degrees")
    )
    return names.join(per, "league", "left").select(
        "league",
        F.coalesce("members", F.lit(0)).cast("bigint").alias("members"),
        F.coalesce("degrees", F.lit(0)).cast("bigint").alias("degrees"),
    )


def league_entries_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every league entry: ``not_integer``, ``repeat``, ``absent`` or ``ok``."""
    entries = tables.league_entries(spark, tables_dir).select(
        "entry_id", "league", entry_page(F.col("entry")).alias("page_id")
    )
    first = F.min("entry_id").over(Window.partitionBy("league", "page_id"))
    entries = entries.withColumn("_first", first)
    ids = broadcast_if_bounded(entries.where(F.col("page_id").isNotNull()).select("page_id").distinct())
    present = (
        graph.expand_links(_links(spark, tables_dir))
        .select("page_id")
        .join(ids, "page_id", "left_semi")
        .distinct()
        .withColumn("_present", F.lit(True))
    )
    joined = entries.join(present, "page_id", "left")
    status = (
        F.when(F.col("page_id").isNull(), "not_integer")
        .when(F.col("entry_id") > F.col("_first"), "repeat")
        .when(F.col("_present").isNull(), "absent")
        .otherwise("ok")
    )
    return joined.select("entry_id", "league", "page_id", status.alias("status"))


def in_degree_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages per in-degree value: ``cnt``, ``pages``."""
    return page_in_degree(spark, tables_dir).groupBy("cnt").agg(F.count(F.lit(1)).cast("bigint").alias("pages"))


def popularity_rank_all_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """League rank with the whole graph as league: pages with strictly smaller in-degree."""
    return ranking.rank_by_smaller(page_in_degree(spark, tables_dir), "cnt").select(
        "page_id", F.col("rank").cast("bigint")
    )


def page_in_degree_distinct_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page, distinct other pages linking to it: ``page_id``, ``sources``.

    Sources carry a null partner, so every page appears; self-links carry a null too.
    """
    mentions = graph.mention_rows(_links(spark, tables_dir)).where("valid")
    pairs = mentions.select(
        F.coalesce("target_id", "page_id").alias("page_id"),
        F.when(F.col("page_id") != F.col("target_id"), F.col("page_id")).alias("src"),
    )
    return pairs.groupBy("page_id").agg(F.count_distinct("src").cast("bigint").alias("sources"))


def page_out_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source page: valid lines and target occurrences over them: ``page_id``, ``lines``, ``cnt``."""
    parsed = graph.parse_links(_links(spark, tables_dir), keep=())
    return parsed.groupBy("page_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.sum(F.size("targets")).cast("bigint").alias("cnt"),
    )


def _degree_and_sourced(lines: DataFrame) -> DataFrame:
    """Per page: in-degree and whether it is the source of some valid line."""
    return graph.expand_links(lines).groupBy("page_id").agg(
        F.sum("weight").cast("bigint").alias("cnt"),
        F.max(F.col("weight") == 0).alias("is_source"),
    )


def target_only_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages that are linked to but never a source: ``page_id``, ``cnt``."""
    return _degree_and_sourced(_links(spark, tables_dir)).where(~F.col("is_source")).select("page_id", "cnt")


def self_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages among their own targets, with the number of such occurrences."""
    pairs = graph.link_pairs(_links(spark, tables_dir))
    return (
        pairs.where(F.col("page_id") == F.col("target_id"))
        .groupBy("page_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("cnt"))
    )


def repeated_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(source, target) pairs occurring at least twice: ``page_id``, ``target_id``, ``cnt``."""
    pairs = graph.link_pairs(_links(spark, tables_dir))
    return (
        pairs.groupBy("page_id", "target_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("cnt"))
        .where(F.col("cnt") >= 2)
    )


def link_graph_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row profile: lines, pages, links, orphans, uncrawled pages, self-links, repeated pairs.

    One scan and one explode feed three chained aggregations: counts per
    (validity, source, target) with the source itself as a null target, then
    per page, then one global row. Every row of a step maps to exactly one row
    of the next, so nothing is read twice.
    """
    rows = graph.mention_rows(_links(spark, tables_dir))
    per_pair = rows.groupBy("valid", "page_id", "target_id").agg(F.count(F.lit(1)).alias("c"))
    is_pair = F.col("target_id").isNotNull()
    is_source = F.col("valid") & ~is_pair
    per_page = (
        per_pair.select(
            F.when(is_pair, F.col("target_id")).when(F.col("valid"), F.col("page_id")).alias("k"),
            F.when(is_pair, F.col("c")).otherwise(F.lit(0)).alias("indeg"),
            is_source.alias("src"),
            F.when(is_source, F.col("c")).otherwise(F.lit(0)).alias("lines"),
            F.when(~F.col("valid"), F.col("c")).otherwise(F.lit(0)).alias("invalid"),
            F.when(is_pair & (F.col("page_id") == F.col("target_id")), F.col("c")).otherwise(F.lit(0)).alias("selfc"),
            F.when(is_pair & (F.col("c") >= 2), F.lit(1)).otherwise(F.lit(0)).alias("rep"),
        )
        .groupBy("k")
        .agg(*[F.sum(c).alias(c) for c in ("indeg", "lines", "invalid", "selfc", "rep")], F.max("src").alias("src"))
    )
    page = F.col("k").isNotNull()
    out = per_page.agg(
        F.sum("lines").alias("valid_lines"),
        F.sum("invalid").alias("invalid_lines"),
        F.count(F.when(page, True)).alias("pages"),
        F.sum("indeg").alias("links"),
        F.count(F.when(page & (F.col("indeg") == 0), True)).alias("orphans"),
        F.count(F.when(page & ~F.col("src"), True)).alias("target_only"),
        F.sum("selfc").alias("self_links"),
        F.sum("rep").alias("repeated_pairs"),
    )
    cols = ("valid_lines", "invalid_lines", "pages", "links", "orphans", "target_only", "self_links", "repeated_pairs")
    return out.select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def top_linked_pages_per_day(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Per UTC crawl day, the ``n`` pages with most target occurrences: ``day``, ``page_id``, ``cnt``, ``rank``.

    Most pages have few links a day, so there are nearly as many counts as links. The number
    of tasks that hold them grows with the length of the lines.
    """
    lines = _links(spark, tables_dir).where(F.col("fetched_at").isNotNull()).select(
        F.to_date("fetched_at").alias("day"), "line"
    )
    tasks = (lines.agg(F.sum(F.octet_length("line"))).first()[0] or 0) // TEXT_PER_TASK + 1
    pairs = graph.link_pairs(lines, keep=("day",)).select("day", "target_id").repartition(tasks, "day", "target_id")
    counts = pairs.groupBy("day", F.col("target_id").alias("page_id")).agg(F.count(F.lit(1)).alias("cnt"))
    return ranking.top_n_per_group(counts, ["day"], n, "page_id").select("day", "page_id", "cnt", "rank")


def _winner_key():
    return F.struct(
        F.col("fetched_at").isNotNull(),
        F.col("fetched_at"),
        F.col("ingested_at"),
        F.col("line_id"),
    )


def latest_crawls(lines: DataFrame) -> DataFrame:
    """The winning crawl of every source page: ``page_id``, ``targets``, ``fetched_at``, ``line_id``.

    Winner: the greatest fetch time (null is oldest), then arrival time, then
    line id. ``max_by`` merges partially on the map side, so a page crawled very
    often does not gather its crawls in one task, and the result does not
    depend on arrival order.
    """
    parsed = graph.parse_links(lines, keep=("line_id", "fetched_at", "ingested_at"))
    return merge_crawls(parsed.select("page_id", "targets", "fetched_at", "ingested_at", "line_id"))


def merge_crawls(crawls: DataFrame, keys: Sequence[str] = ("page_id",)) -> DataFrame:
    """Keep the newest crawl per page, or per ``keys``, among rows with ``targets, fetched_at, ingested_at, line_id``."""
    best = F.max_by(F.struct("targets", "fetched_at", "ingested_at", "line_id"), _winner_key())
    return crawls.groupBy(*keys).agg(best.alias("w")).select(
        *keys, "w.targets", "w.fetched_at", "w.ingested_at", "w.line_id"
    )


def link_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current out-links of every crawled page: ``page_id``, ``targets``, ``fetched_at``, ``line_id``."""
    return latest_crawls(_links(spark, tables_dir)).select("page_id", "targets", "fetched_at", "line_id")


def snapshot_in_degree(snapshot: DataFrame) -> DataFrame:
    """In-degree over a snapshot's crawls: winning sources and their targets."""
    rows = snapshot.select(
        F.inline(
            F.concat(
                F.array(F.struct(F.col("page_id").alias("page_id"), F.lit(0).alias("weight"))),
                F.transform("targets", lambda t: F.struct(t.alias("page_id"), F.lit(1).alias("weight"))),
            )
        )
    )
    return graph.in_degree(rows)


def latest_snapshot_in_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-degree of every page when each crawled page contributes only its latest crawl."""
    return snapshot_in_degree(link_snapshot(spark, tables_dir))


def top_popular_pages_compat(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Top pages in the legacy tie order: from in-degree 128 up, the smaller id wins a tie at the cut."""
    return top_popular_pages(spark, tables_dir, n, compat=True)


def popularity_league_compat(spark: SparkSession, tables_dir: str, league: str = DEFAULT_LEAGUE) -> DataFrame:
    """League ranks in the legacy output: rank 1 shown as 0, ranks above the number of distinct in-degrees dropped."""
    return popularity_league(spark, tables_dir, league, compat=True)
