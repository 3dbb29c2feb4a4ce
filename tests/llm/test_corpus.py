"""The whole corpus pipeline, and queries whose limits and digests are set where they are registered."""

import hashlib
import os
import zlib

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallyrank.llm import queries


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def test_pipeline_from_documents_to_sequences(spark, folder):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = corpus_pipeline.run(spark, folder).collect()
    kept = {r.doc_id for r in rows}
    assert len(texts) / 2 < len(kept) < len(texts) and kept <= set(texts)
    assert len({texts[d] for d in kept}) == len(kept)  # of equal documents one stays
    sequences, pieces = {}, {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces.setdefault(r.doc_id, []).append((r.start, r.length, r.doc_tokens))
    for parts in sequences.values():
        parts.sort()
        assert sum(n for _, n in parts) <= 2048 and all(a + n == b for (a, n), (b, _) in zip(parts, parts[1:]))
    for parts in pieces.values():
        parts.sort()
        assert parts[0][0] == 0 and all(a + n == b for (a, n, _), (b, _, _) in zip(parts, parts[1:]))
        assert sum(n for _, n, _ in parts) == parts[0][2]


def test_without_text_left_after_cutting(spark):
    passage = " ".join(f"word{i}" for i in range(60))
    rows = [(1, passage, 0), (2, passage + "\n\n", 0), (3, "other text", 0), (4, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_chars int")
    got = {r.doc_id: r.n_chars for r in corpus_pipeline.no_repeated_passages(spark, docs, "").collect()}
    assert got == {1: len(passage), 3: 10}


def test_token_limit_and_bytes(spark, folder):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = queries.document_token_counts(spark, folder).collect()
    assert len(got) == len(texts)
    for r in got:
        n = len(tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(texts[r.doc_id].encode()), n, n > 1024)


def test_held_out_rows_and_cuts(spark, folder):
    for job, divisor, rest in ((queries.document_quality, 5, 0), (queries.document_languages, 4, 2)):
        for r in job(spark, folder).collect():
            assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % divisor == rest)
            assert 0 <= r.score <= 1 and r.asDict().get("predicted", r.score >= 0.3) == (r.score >= 0.3)


def test_digest_of_untouched_documents(spark, folder):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    same = [r for r in queries.repeated_text_removed(spark, folder).collect() if not r.n_removed]
    assert len(same) > len(texts) / 2
    assert all(r.kept_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest() and r.n_spans == 0 for r in same if r.doc_id in texts)


def test_exact_search_on_whole_numbers(spark, folder):
    rows = [(r.vec_id, [int(c * 1024 // 1) for c in r.embedding]) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    got = {}
    for r in queries.top_integer_products(spark, folder).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    queried = [r for r in rows if r[0] % 100 == 0]
    assert got.keys() == {q for q, _ in queried}
    for q, v in queried:
        best = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in rows if i != q)[:10]
        assert got[q] == {n + 1: (i, -s) for n, (s, i) in enumerate(best)}
