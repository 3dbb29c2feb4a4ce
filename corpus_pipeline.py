"""A training corpus from raw documents: filtered, deduplicated and packed.

Each stage takes the session, the documents that the stage before it kept, and the folder of
tables, and returns documents with the same columns; the last one returns packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.llm.languages import UNKNOWN, identify_languages, learn_languages
from tallyrank.llm.packing import packed
from tallyrank.llm.quality import learn_quality, score_quality
from tallyrank.llm.queries import id_rest, table, tokenizer_file
from tallyrank.llm.repeated_text import without_repeats
from tallyrank.llm.scratch import saved
from tallyrank.llm.shingle_join import near_duplicates

LEAST_QUALITY = 0.3
MOST_BREAKS = 0.45  # phrase ends for each letter; random letters have about 0.5, a foreign script nearly 1


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose lines read like those of documents labelled good."""
    model = learn_quality(docs, table(spark, sf_dir, "labels").where(id_rest("doc_id", 5) != 0))
    return score_quality(docs, model, score_col="__quality").where(F.col("__quality") >= LEAST_QUALITY).select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that fit a learned language, or several, as very short ones do; texts without letters go."""
    model = learn_languages(docs.where(id_rest("doc_id", 4) != 2))
    scored = identify_languages(docs.select(F.struct(*docs.columns).alias("doc"), F.col("text").alias("text")), model)
    kept = scored.where((F.col("language.name") != UNKNOWN) & (F.col("language.breaks") <= MOST_BREAKS))
    return kept.select("doc.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without near duplicates, and the one with the smallest id of each group."""
    others = near_duplicates(docs).where("doc <> component").select(F.col("doc").alias("__doc"))
    return docs.join(others, F.col("doc_id") == F.col("__doc"), "left_anti")


def no_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has; those with nothing left go."""
    cut = saved(without_repeats(docs), "cut_documents")  # so that the filter does not cut every text again
    return cut.where(F.length(F.trim("text", F.lit(" \t\n\x0b\f\r"))) > 0).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of at most 2048."""
    return packed(docs, tokenizer_file("word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("quality", good_quality),
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("repeated passages", no_repeated_passages),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each one's result is written before the next reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus_{name.replace(' ', '_')}")
    return docs
