"""Title tokens: split, lowercase, remove stop words, count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.functions.text import STANDARD_DELIMITERS, lower_word, split_title
from tallyrank.operators.joins import broadcast_if_bounded


def stop_list(stopwords: DataFrame, col: str = "word") -> DataFrame:
    """Distinct non-blank stop words exactly as written (no trimming, no case change)."""
    return (
        stopwords.select(F.col(col).alias("word"))
        .where(F.col("word").isNotNull() & (F.col("word") != ""))
        .distinct()
    )


def tokenize(
    lines: DataFrame,
    line_col: str = "line",
    chars: str = STANDARD_DELIMITERS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per token of every non-null line: ``keep...``, ``pos``, ``word``.

    ``pos`` is the 0-based index of the token in its line; ``word`` is lowercased.
    Repeated rows give their tokens again.
    """
    pieces = lines.select(*keep, split_title(F.col(line_col), chars).alias("_pieces"))
    return pieces.select(*keep, F.posexplode("_pieces").alias("pos", "_tok")).select(
        *keep, "pos", lower_word(F.col("_tok")).alias("word")
    )


def remove_stopwords(tokens: DataFrame, stops: DataFrame) -> DataFrame:
    """Drop tokens equal to a stop word; the stop list is broadcast when its size allows."""
    return tokens.join(broadcast_if_bounded(stops), "word", "left_anti")


def drop_empty(tokens: DataFrame) -> DataFrame:
    return tokens.where(F.col("word") != "")


def count_words(tokens: DataFrame, keys: Sequence[str] = ("word",)) -> DataFrame:
    """Occurrences per key; partial aggregation runs before the shuffle, so hot words stay cheap."""
    return tokens.groupBy(*keys).agg(F.count(F.lit(1)).alias("cnt"))
