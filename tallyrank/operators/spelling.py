"""Words that are one edit apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LONG = 64  # characters from which on words are compared by their ends
END = 30  # one edit leaves this many characters at one end of a long word


def _shared_forms(word: Column) -> Column:
    """Strings of which two words have one in common if they are one edit apart.

    These are the word itself and what is left of it without any one character. Long words, which would
    have very many such forms, are found by their first and last characters. Words about as long as ``LONG`` have both.
    """
    size = F.char_length(word)
    shorter = F.transform(F.sequence(F.lit(0), size), lambda i: F.concat(F.substr(word, F.lit(1), i), F.substr(word, i + 2)))
    ends = F.array(F.concat(F.lit("first "), F.substr(word, F.lit(1), F.lit(END))), F.concat(F.lit("last "), F.substr(word, F.lit(-END))))
    none = F.array().cast("array<string>")
    return F.array_distinct(F.concat(F.when(size <= LONG + 1, shorter).otherwise(none), F.when(size >= LONG, ends).otherwise(none)))


def one_edit_apart(a: Column, b: Column) -> Column:
    """Whether one character inserted, deleted or replaced, or two neighbours swapped, turn one word into the other."""
    swapped = F.exists(
        F.sequence(F.lit(1), F.greatest(F.char_length(a) - 1, F.lit(1))),
        lambda i: (F.substr(a, i, F.lit(1)) == F.substr(b, i + 1, F.lit(1)))
        & (F.substr(a, i + 1, F.lit(1)) == F.substr(b, i, F.lit(1)))
        & (F.substr(a, F.lit(1), i - 1) == F.substr(b, F.lit(1), i - 1))
        & (F.substr(a, i + 2) == F.substr(b, i + 2)),
    )
    return (a != b) & ((F.levenshtein(a, b, 1) == 1) | ((F.char_length(a) == F.char_length(b)) & swapped))


def likely_meant(counts: DataFrame, times: int = 20, shortest: int = 5) -> DataFrame:
    """Words with another one that is one edit apart and ``times`` as frequent: ``word``, ``cnt``, ``suggestion``, ``suggestion_cnt``.

    ``counts`` has one row per ``word`` with its ``cnt``. The suggestion is the most frequent word one edit apart; of equally
    frequent ones, the greater by bytes. Words of fewer than ``shortest`` characters get none, as they have neighbours by chance.
    """
    usual = counts.where((F.col("cnt") >= times) & (F.char_length("word") >= shortest - 1))
    usual = usual.select(F.col("word").alias("other"), F.col("cnt").alias("other_cnt"), F.explode(_shared_forms(F.col("word"))).alias("form"))
    rare = counts.where(F.char_length("word") >= shortest).select("word", "cnt", F.explode(_shared_forms(F.col("word"))).alias("form"))
    pairs = rare.join(usual, "form").where((F.col("other_cnt") >= times * F.col("cnt")) & one_edit_apart(F.col("word"), F.col("other")))
    best = pairs.groupBy("word", "cnt").agg(F.max(F.struct("other_cnt", "other")).alias("best"))
    return best.select("word", "cnt", F.col("best.other").alias("suggestion"), F.col("best.other_cnt").alias("suggestion_cnt"))
