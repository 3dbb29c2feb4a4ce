"""Title jobs: word counts, top words and their statistics, and word-level profiles.

Every job reads ``title_lines`` (and, where stop words apply, ``stopwords``) from
``tables_dir``. Tokens are the pieces of each non-null line split at the
delimiters, lowercased; a repeated row counts again unless a job says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.functions.stats import integer_stats
from tallyrank.functions.text import STANDARD_DELIMITERS, lower_word, only_delimiters, split_title
from tallyrank.operators import ranking, tokens
from tallyrank.operators.joins import broadcast_if_bounded
from tallyrank.sources import paths, tables, text_files

# Each delimiter set adds an expression to the plan that splits the titles; more sets take further scans.
SETS_PER_SCAN = 32


def _stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tokens.stop_list(tables.stopwords(spark, tables_dir))


def kept_tokens(
    spark: SparkSession,
    tables_dir: str,
    keep=(),
    drop_empty: bool = False,
    lines: DataFrame | None = None,
    chars: str = STANDARD_DELIMITERS,
) -> DataFrame:
    """Tokens of the title lines with stop words removed (and empty tokens, if asked)."""
    src = lines if lines is not None else tables.title_lines(spark, tables_dir)
    toks = tokens.tokenize(src, keep=keep, chars=chars)
    toks = tokens.remove_stopwords(toks, _stops(spark, tables_dir))
    return tokens.drop_empty(toks) if drop_empty else toks


def word_counts(
    spark: SparkSession, tables_dir: str, drop_empty: bool = False, delimiters: str = STANDARD_DELIMITERS
) -> DataFrame:
    return tokens.count_words(kept_tokens(spark, tables_dir, drop_empty=drop_empty, chars=delimiters))


def title_word_count(spark: SparkSession, tables_dir: str, delimiters: str = STANDARD_DELIMITERS) -> DataFrame:
    """Occurrences of every non-stop word, the empty token included: ``word``, ``cnt``."""
    return word_counts(spark, tables_dir, drop_empty=False, delimiters=delimiters)


def write_title_word_count(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write ``word<TAB>cnt`` lines sorted by word within each file; refuses an existing folder.

    Returns the counts read back from what was written.
    """
    out_dir = out_dir or paths.fresh_dir(spark, "title_word_count")
    text_files.write_pairs(title_word_count(spark, tables_dir), out_dir, "word", "cnt", sort_within="word")
    return text_files.read_pairs(spark, out_dir, "word", "cnt")


def top_title_words(
    spark: SparkSession, tables_dir: str, n: int = 10, compat: bool = False, delimiters: str = STANDARD_DELIMITERS
) -> DataFrame:
    """The ``n`` most frequent non-empty, non-stop words, in ascending count order."""
    ranking.check_n(n)
    return ranking.top_n(word_counts(spark, tables_dir, True, delimiters), n, "word", compat=compat)


def write_top_title_words(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, n: int = 10, compat: bool = False
) -> DataFrame:
    """Write the top words as ``word<TAB>cnt`` lines in ascending count order (one file)."""
    out_dir = out_dir or paths.fresh_dir(spark, "top_title_words")
    top = top_title_words(spark, tables_dir, n, compat)
    text_files.write_ordered_pairs(top, out_dir, "word", "cnt", ["cnt", "word"])
    return text_files.read_pairs(spark, out_dir, "word", "cnt")


def top_title_word_stats(
    spark: SparkSession, tables_dir: str, n: int = 10, delimiters: str = STANDARD_DELIMITERS
) -> DataFrame:
    """Integer Mean, Sum, Min, Max and Var of the counts of the ``n`` most frequent words."""
    return integer_stats(top_title_words(spark, tables_dir, n, delimiters=delimiters)).select("stat", "value")


def write_top_title_word_stats(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, n: int = 10
) -> DataFrame:
    """Write ``stat<TAB>value`` lines in the order Mean, Sum, Min, Max, Var."""
    out_dir = out_dir or paths.fresh_dir(spark, "top_title_word_stats")
    stats = integer_stats(top_title_words(spark, tables_dir, n))
    text_files.write_ordered_pairs(stats, out_dir, "stat", "value", ["ord"])
    return text_files.read_pairs(spark, out_dir, "stat", "value")


def title_word_count_custom_delimiters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per named delimiter set: ``set_name``, ``word``, ``cnt``.

    The sets are configuration, a few short rows of it, and are read to the driver. One
    scan of the titles splits every line once for each of up to ``SETS_PER_SCAN`` sets, with
    their characters as constants; one aggregation counts all sets. A set
    without characters leaves each line whole.
    """
    rows = tables.delimiter_sets(spark, tables_dir).select("set_name", "chars").collect()
    line = F.col("line")
    split = spark.createDataFrame([], "set_name string, pieces array<string>")
    for at in range(0, len(rows), SETS_PER_SCAN):
        per_set = [
            F.struct(
                F.lit(r.set_name).alias("set_name"),
                (split_title(line, r.chars) if r.chars else F.when(line.isNotNull(), F.array(line))).alias("pieces"),
            )
            for r in rows[at : at + SETS_PER_SCAN]
        ]
        split = split.unionByName(tables.title_lines(spark, tables_dir).select(F.inline(F.array(*per_set))))
    toks = split.select("set_name", F.explode("pieces").alias("_tok")).select(
        "set_name", lower_word(F.col("_tok")).alias("word")
    )
    toks = tokens.remove_stopwords(toks, _stops(spark, tables_dir))
    return tokens.count_words(toks, keys=("set_name", "word"))


def title_word_count_distinct_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts where each line id counts once (redelivered rows are identical copies)."""
    lines = tables.title_lines(spark, tables_dir).select("line_id", "line").distinct()
    return tokens.count_words(kept_tokens(spark, tables_dir, lines=lines))


def stopword_list_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stop words as the counting jobs apply them: distinct, non-blank, as written."""
    return _stops(spark, tables_dir)


def tokenize_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token of every row before stop-word removal: ``line_id``, ``pos``, ``word``."""
    return tokens.tokenize(tables.title_lines(spark, tables_dir), keep=("line_id",))


def title_tokens_without_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens after stop-word removal, with their position among all tokens of the line."""
    return kept_tokens(spark, tables_dir, keep=("line_id",)).select("line_id", "pos", "word")


def stopword_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every stop word, how many tokens it removes: ``word``, ``removed``."""
    stops = _stops(spark, tables_dir)
    toks = tokens.tokenize(tables.title_lines(spark, tables_dir))
    hits = (
        toks.join(broadcast_if_bounded(stops), "word")
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("removed"))
    )
    return stops.join(hits, "word", "left").select(
        "word", F.coalesce(F.col("removed"), F.lit(0)).cast("bigint").alias("removed")
    )


def distinct_word_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct non-empty, non-stop words and of their occurrences."""
    counts = word_counts(spark, tables_dir, drop_empty=True)
    return counts.agg(
        F.count(F.lit(1)).cast("bigint").alias("words"),
        F.coalesce(F.sum("cnt"), F.lit(0)).cast("bigint").alias("occurrences"),
    )


def word_frequency_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer statistics of the counts of all distinct words."""
    return integer_stats(word_counts(spark, tables_dir, drop_empty=True)).select("stat", "value")


def word_frequency_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many distinct words occur exactly ``cnt`` times: ``cnt``, ``words``."""
    counts = word_counts(spark, tables_dir, drop_empty=True)
    return counts.groupBy("cnt").agg(F.count(F.lit(1)).cast("bigint").alias("words"))


def title_word_line_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per word, distinct line ids containing it and total occurrences: ``word``, ``lines``, ``cnt``."""
    toks = kept_tokens(spark, tables_dir, keep=("line_id",), drop_empty=True)
    per_line = toks.groupBy("word", "line_id").agg(F.count(F.lit(1)).alias("occ"))
    return per_line.groupBy("word").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"), F.sum("occ").cast("bigint").alias("cnt")
    )


def stopword_candidates(spark: SparkSession, tables_dir: str, f: float = 0.01) -> DataFrame:
    """Words found in at least a share ``f`` of the distinct lines: ``word``, ``lines``, ``share``."""
    if not 0 < f <= 1:
        raise ValueError("f must be in (0, 1]")
    lines = (
        tables.title_lines(spark, tables_dir)
        .select("line_id", "line")
        .where(F.col("line").isNotNull())
        .distinct()
    )
    total = lines.count()
    toks = tokens.drop_empty(tokens.tokenize(lines, keep=("line_id",)))
    per_word = toks.select("word", "line_id").distinct().groupBy("word").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines")
    )
    return per_word.where(F.col("lines") >= F.lit(f) * F.lit(total)).select(
        "word", "lines", (F.col("lines") / F.lit(total)).cast("double").alias("share")
    )


def top_title_words_per_day(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent words of each UTC publication day: ``day``, ``word``, ``cnt``, ``rank``."""
    lines = tables.title_lines(spark, tables_dir).where(F.col("published_at").isNotNull()).select(
        F.to_date("published_at").alias("day"), "line"
    )
    toks = kept_tokens(spark, tables_dir, keep=("day",), drop_empty=True, lines=lines)
    counts = tokens.count_words(toks, keys=("day", "word"))
    return ranking.top_n_per_group(counts, ["day"], n, "word").select("day", "word", "cnt", "rank")


VALIDATION_ISSUES = ("null_line", "empty_line", "no_words", "has_cr", "edge_space", "long_line", "redelivered")
QUARANTINED_ISSUES = VALIDATION_ISSUES[:4]
LONG_LINE_CHARS = 1000


def _issue_flags():
    line = F.col("line")
    return {
        "null_line": line.isNull(),
        "empty_line": line == "",
        "no_words": only_delimiters(line),
        "has_cr": F.instr(line, "\r") > 0,
        "edge_space": line.startswith(" ") | line.endswith(" "),
        "long_line": F.char_length(line) > LONG_LINE_CHARS,
    }


def title_lines_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One count per defect class of the title lines: ``issue``, ``rows`` (all seven classes)."""
    flags = _issue_flags()
    lines = tables.title_lines(spark, tables_dir)
    agg = lines.agg(
        *[F.count(F.when(cond, True)).alias(name) for name, cond in flags.items()],
        (F.count(F.lit(1)) - F.count_distinct("line_id")).alias("redelivered"),
    )
    return agg.select(
        F.inline(
            F.array(*[F.struct(F.lit(i).alias("issue"), F.col(i).cast("bigint").alias("rows")) for i in VALIDATION_ISSUES])
        )
    )


def title_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the null, empty, delimiter-only and CR classes: ``line_id``, ``issue``."""
    flags = _issue_flags()
    lines = tables.title_lines(spark, tables_dir)
    tagged = lines.select(
        "line_id",
        F.filter(
            F.array(*[F.when(flags[i], F.lit(i)) for i in QUARANTINED_ISSUES]), lambda x: x.isNotNull()
        ).alias("issues"),
    )
    return tagged.select("line_id", F.explode("issues").alias("issue"))


def validate_and_quarantine(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Write the quarantined rows as Parquet, then return the per-class profile."""
    quarantine_dir = quarantine_dir or paths.fresh_dir(spark, "title_line_quarantine")
    title_line_quarantine(spark, tables_dir).write.mode("errorifexists").parquet(quarantine_dir)
    return title_lines_validate(spark, tables_dir)


def top_title_words_compat(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Top words in the legacy tie order: from count 128 up, the smaller word wins a tie at the cut."""
    return top_title_words(spark, tables_dir, n, compat=True)


def title_word_count_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts by hour, day and month of publication and in total: ``level``, ``period_start``, ``word``, ``cnt``.

    The titles are read and split once. Only the hourly counts, not the tokens, are expanded to the
    other levels. ``period_start`` is null for the total.
    """
    lines = tables.title_lines(spark, tables_dir).where("published_at is not null")
    hours = lines.select(F.window("published_at", "1 hour").start.alias("hour"), "line")
    hourly = tokens.count_words(kept_tokens(spark, tables_dir, keep=("hour",), drop_empty=True, lines=hours), ("hour", "word"))
    date = F.to_date("hour")
    periods = hourly.withColumn("day", date.cast("timestamp_ntz")).withColumn("month", F.trunc(date, "month").cast("timestamp_ntz"))
    levels = ("hour", "day", "month")
    summed = periods.groupingSets([["word", p] for p in levels] + [["word"]], "word", *levels).agg(
        F.sum("cnt").alias("cnt"), *[F.grouping(p).alias(f"no_{p}") for p in levels]
    )
    level = F.when(F.col("no_hour") == 0, "hour").when(F.col("no_day") == 0, "day").when(F.col("no_month") == 0, "month").otherwise("total")
    return summed.select(level.alias("level"), F.coalesce(*levels).alias("period_start"), "word", F.col("cnt").cast("bigint"))
