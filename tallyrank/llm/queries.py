"""Queries that apply this subpackage's operators to whole tables of a folder.

Tokenizer files are looked up in ``tokenizers``, which defaults to the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.llm.exact_search import largest_products
from tallyrank.llm.graph_index import build_index, nearest_neighbours
from tallyrank.llm.languages import identify_languages, learn_languages
from tallyrank.llm.licenses import license_notices
from tallyrank.llm.mixing import mixed_sources
from tallyrank.llm.packing import packed
from tallyrank.llm.pieces import segmentations
from tallyrank.llm.quality import learn_quality, score_quality
from tallyrank.llm.repeated_text import remove_repeats
from tallyrank.llm.scratch import saved
from tallyrank.llm.shingle_join import near_duplicates
from tallyrank.llm.tokens import token_counts
from tallyrank.llm.vectors import usable
from tallyrank.llm.whitening import Whitening, fit_whitening, whitened


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizers: str | None = None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def id_rest(id_col: str, divisor: int):
    """A stable pseudo-random remainder of an id, for setting rows apart from learning."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % divisor


def best_segmentations(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """The five best ways to cut each document into vocabulary pieces, with scores and digests of their ids."""
    return segmentations(table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model", tokenizers))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which known licence notices each document contains."""
    return license_notices(table(spark, tables_dir, "documents"))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizers: str | None = None, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of each document, and whether it is longer than ``limit`` tokens."""
    docs = token_counts(table(spark, tables_dir, "documents").select("doc_id", "text"), tokenizer_file("byte_bpe_50k.json", tokenizers))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return docs.select("doc_id", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings found for every twentieth one, by inner product."""
    vectors = usable(table(spark, tables_dir, "embeddings"), "vec_id", "embedding", min_norm=True)
    return nearest_neighbours(vectors.where("id % 20 = 0"), build_index(vectors, 20), 20)


def top_integer_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 embeddings with the largest inner product for every hundredth one, exactly, on components as 1/1024ths."""
    vectors = usable(table(spark, tables_dir, "embeddings"), "vec_id", "embedding", min_norm=False)
    whole = vectors.select("id", F.transform("vector", lambda x: F.floor(x * 1024)).alias("vector"))
    return largest_products(whole.where("id % 100 = 0"), whole, 10)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each document; a fifth of the ids is held out from learning."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    model = learn_quality(docs, table(spark, tables_dir, "labels").where(id_rest("doc_id", 5) != 0))
    return score_quality(docs, model).select(
        "doc_id",
        (id_rest("doc_id", 5) == 0).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.3).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document; a quarter of the ids is held out from learning."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = learn_languages(docs.where(id_rest("doc_id", 4) != 2))
    return identify_languages(docs, model).select(
        "doc_id",
        (id_rest("doc_id", 4) == 2).alias("held_out"),
        F.col("language.name").alias("lang_pred"),
        F.col("language.score").alias("score"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Pieces of all documents in training sequences of at most 2048 tokens."""
    return packed(table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json", tokenizers))


def repeated_text_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how much text of 100 bytes and more occurred earlier, and a digest of what is left."""
    docs = remove_repeats(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        F.col("repeats.removed").alias("n_removed"),
        F.col("repeats.spans").alias("n_spans"),
        F.sha2("repeats.kept", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its number of 4-word shingles and its group of documents that overlap by 85 percent."""
    groups = near_duplicates(table(spark, tables_dir, "documents"), words=4, percent=85)
    return groups.select(F.col("doc").alias("doc_id"), F.col("n").cast("bigint").alias("n_shingles"), F.col("component").alias("component_id"))


def whitened_embeddings(spark: SparkSession, tables_dir: str, components: int = 8) -> DataFrame:
    """Whitened embeddings, on components as 1/1024ths: a row for each vector and main axis.

    ``deviation`` is n^2 times a vector's squared distance from the mean, exactly, or null if it exceeds 64 bits.
    Vectors of another length than the most frequent one are left out.
    """
    vectors = usable(table(spark, tables_dir, "embeddings"), "vec_id", "embedding", min_norm=False)
    whole = saved(vectors.select("id", F.transform("vector", lambda x: F.floor(x * 1024) + 100_000).alias("vector")), "whole_vectors")
    width = whole.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    rows = whole.where(F.size("vector") == (width.width if width else 0))
    model = fit_whitening(rows, components)
    if model is None:
        model = Whitening(0, [], 0.0, np.zeros(0), np.zeros((0, 0)))
    apart = F.transform("vector", lambda x, i: (x * model.n - F.get(F.lit(model.sums).cast("array<bigint>"), i)).cast("decimal(19,0)"))
    squares = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda total, x: (total + x * x).cast("decimal(38,0)"))
    explained = F.lit((model.variance / model.trace).tolist() if model.trace else []).cast("array<double>")
    return whitened(rows, model).select("id", squares.try_cast("bigint").alias("deviation"), F.posexplode("whitened").alias("at", "whitened")).select(
        F.col("id").alias("vec_id"),
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a training mix takes from each document, when sources weigh 5, 2 and 1 in turn."""
    mix = mixed_sources(table(spark, tables_dir, "documents"))
    return mix.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
