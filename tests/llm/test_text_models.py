"""Tokens, packing, segmentation, languages, quality and licences on small made-up texts."""

import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import known_language
from tallyrank.llm import packing, pieces
from tallyrank.llm.languages import LanguageModel, identify_languages, learn_languages
from tallyrank.llm.licenses import TEMPLATES, license_notices
from tallyrank.llm.packing import packed
from tallyrank.llm.quality import QualityModel, learn_quality, marginals, score_quality
from tallyrank.llm.stretches import spread
from tallyrank.llm.tokens import definition, token_counts

FOLDER = os.environ["TOKENIZER_DIR"]
ODD = [
    None, "", " ", "plain words, twice. plain words", "  a  b 　\n\nc", "don't\t\tI'll <|endoftext|> go", "é é 日本 語",
    "x" * 3000, "word " * 2500, "a \r\n b  ", "ΑΣ İ ǅ",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "spare") for i, t in enumerate(ODD)] + [(3, ODD[3], "spare"), (None, "no id", None)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, length string").repartition(3).cache()


def test_tokens_and_packing_equal_the_tokenizer(spark, docs):
    from tokenizers import Tokenizer

    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        own = Tokenizer.from_str(definition(f"{FOLDER}/{name}"))
        want = {t: own.encode(t or "", add_special_tokens=False).ids for t in [*ODD, "no id"]}
        got = token_counts(docs, f"{FOLDER}/{name}").collect()
        assert len(got) == len(ODD) + 2 and all(r.n_tokens == len(want[r.text]) for r in got)
    rows = packed(docs.where("doc_id is not null and doc_id <> 3"), f"{FOLDER}/word_bpe_49k.json", with_ids=True).collect()
    for doc, text in enumerate(ODD):
        own = sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.start)
        if doc != 3:
            assert [x for r in own for x in r.ids] == [*want[text], 1]
            assert all(r.doc_tokens == len(want[text]) + 1 and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in own)
    for _, group in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), key=lambda r: r.sequence_id):
        end = 0
        for r in group:
            assert r.offset == end
            end += r.length
        assert end <= packing.CAPACITY
    assert packed(docs.limit(0), f"{FOLDER}/word_bpe_49k.json").count() == 0


def test_sequences_are_nearly_full():
    sizes = np.random.default_rng(3).integers(1, 513, 1500)
    where = packing.share_out(sizes)
    sums = np.bincount(where, sizes)
    assert sums.max() <= packing.CAPACITY and len(sums) <= 1.02 * sizes.sum() / packing.CAPACITY + 1


def test_n_best_equals_all_segmentations():
    rng = random.Random(5)
    known = {w: (i, -rng.random() * len(w)) for i, w in enumerate({"".join(rng.choices("abc", k=rng.randint(1, 3))) for _ in range(25)})}
    for _ in range(60):
        text = "".join(rng.choices("abcd", k=rng.randint(1, 8)))
        scores = []
        for cuts in itertools.product([False, True], repeat=len(text) - 1):
            at = [0, *(i + 1 for i, c in enumerate(cuts) if c), len(text)]
            parts = [text[a:b] for a, b in itertools.pairwise(at)]
            if all(p in known or len(p) == 1 for p in parts):
                scores.append(sum(known[p][1] if p in known else -9.0 for p in parts))
        want = sorted(scores, reverse=True)[:5]
        got = pieces.n_best(text, known, 3, -9.0, 5)
        assert np.allclose([s for s, _ in got], want)
        best, loss, _ = pieces.best_and_loss(text, known, 3, -9.0)
        assert np.isclose(best, want[0]) and (len(want) == 1 or np.isclose(loss, want[0] - want[1]))


def test_equal_scores_do_not_widen_the_search():
    text = "x" * 100_000
    got = pieces.n_best(text, {"x" * n: (n, -float(n)) for n in (1, 2, 3, 4)}, 4, -9.0, 5)
    assert [s for s, _ in got] == [-100_000.0] * 5 and len({tuple(cuts) for _, cuts in got}) == 5
    assert pieces.n_best("", {}, 4, -9.0, 5) == [(0.0, [])]


def test_segmentations_decode_to_the_text(docs):
    path = f"{FOLDER}/piece_bpe_32k.model"
    with open(path, "rb") as f:
        own = pieces.PieceEncoder(f.read(), 4)
    rows = pieces.segmentations(docs, path, n=4, with_ids=True).where("doc_id is not null").collect()
    assert {r.doc_id for r in rows} == set(range(len(ODD)))
    for r in rows:
        assert r.exact and own.decode(r.ids) == (ODD[r.doc_id] or "").encode()
    best = sorted((r for r in rows if r.doc_id == 5), key=lambda r: r["rank"])
    assert len(best) == 4 and [r.score for r in best] == sorted((r.score for r in best), reverse=True)
    assert len({tuple(r.ids) for r in best}) == 4


def test_languages_of_unseen_texts(spark):
    rng = random.Random(6)
    sounds = {"one": ["ka", "lo", "mi", "tar"], "two": ["sch", "ein", "ung", "be"]}  # made-up languages
    prose = lambda lang, n: " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(n))
    labelled = spark.createDataFrame([(lang, prose(lang, 200)) for lang in sounds for _ in range(5)] + [(None, "x"), ("one", None)], "lang string, text string")
    model = learn_languages(labelled)
    rows = [(lang, prose(lang, 30), "x") for lang in sounds for _ in range(20)] + [("und", t, "x") for t in (None, "", " 12 !")]
    got = identify_languages(spark.createDataFrame(rows, "lang string, text string, language string"), model).collect()
    assert len(got) == 43 and all(r.language.name == r.lang and 0 <= r.language.score <= 1 for r in got)
    none = identify_languages(labelled, learn_languages(labelled.limit(0))).select("language.name").distinct().collect()
    assert [r.name for r in none] == ["und"]


def test_languages_with_many_letters_and_scripts(spark):
    rng = random.Random(12)
    first = {"latin": (0x61, 26), "greek": (0x3B1, 17), "georgian": (0x10D0, 33), "armenian": (0x561, 38), "han": (0x4E00, 900), "adlam": (0x1E922, 34)}
    words = {lang: ["".join(chr(at + rng.randrange(n)) for _ in range(4)) for _ in range(300)] for lang, (at, n) in first.items()}  # made-up words
    prose = lambda lang, n: " ".join(rng.choices(words[lang], k=n))
    sizes = dict(zip(first, (900, 800, 150, 60, 300, 100)))
    model = learn_languages(spark.createDataFrame([(lang, prose(lang, n)) for lang, n in sizes.items() for _ in range(5)], "lang string, text string"))
    rows = [(lang, prose(lang, 12)) for lang in first for _ in range(10)]
    got = identify_languages(spark.createDataFrame(rows, "lang string, text string"), model).collect()
    assert all(r.language.name == r.lang and r.language.score > 0.5 for r in got)


def test_languages_learned_from_distinct_texts_in_equal_shares(spark):
    rng = random.Random(13)
    prose = lambda sounds, n: " ".join("".join(rng.choices(sounds, k=3)) for _ in range(n))
    one, two = ["ka", "lo", "mi", "tar"], ["ak", "ol", "im", "rat"]  # made-up languages
    first = lambda texts: spark.createDataFrame([(t,) for t in texts], "text string").orderBy(F.xxhash64("text")).first().text
    odd = ["".join(p) + " " for p in itertools.permutations("vwxyz", 4)]
    copied = [("one", first(odd))] * 3000 + [("one", prose(one, 200)) for _ in range(5)]
    long = [("two", first(w * 5_000 for w in odd))] + [("two", prose(two, 200)) for _ in range(5)]
    model = learn_languages(spark.createDataFrame(copied + long, "lang string, text string"))
    rows = [(lang, prose(sounds, 30)) for lang, sounds in (("one", one), ("two", two)) for _ in range(20)]
    got = identify_languages(spark.createDataFrame(rows, "lang string, text string"), model).collect()
    assert all(r.language.name == r.lang for r in got)


def test_texts_that_fit_several_languages_stay_in_the_corpus(spark):
    rng = random.Random(14)
    sounds = {"one": ["ka", "lo", "mi"], "two": ["sa", "il", "om"], "three": ["fa", "ik", "mo"]}  # made-up languages
    rows = [(lang, " ".join("".join(rng.choices(s, k=3)) for _ in range(100))) for lang, s in sounds.items() for _ in range(20)]
    rows += [(None, "A."), (None, "щжфы цвхю эъёй"), (None, "12")]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id bigint, lang string, text string")
    assert sorted(r.doc_id for r in known_language(spark, docs, "").collect()) == list(range(61))


def test_marginals_equal_the_sum_over_all_labellings():
    rng = np.random.default_rng(7)
    unary, change = rng.normal(size=4), rng.normal(size=(2, 2))
    total, good = 0.0, np.zeros(4)
    for labels in itertools.product([0, 1], repeat=4):
        weight = np.exp(np.dot(unary, labels) + sum(change[a, b] for a, b in itertools.pairwise(labels)))
        total += weight
        good += weight * np.array(labels)
    got, _ = marginals(np.r_[unary, 0.3], np.array([4, 1]), change)
    assert np.allclose(got, [*(good / total), 1 / (1 + np.exp(-0.3))])


def test_quality_of_unseen_texts(spark):
    rng = random.Random(8)
    words = ["the", "river", "runs", "past", "old", "stone", "houses"]
    good = lambda: "\n".join(" ".join(rng.choices(words, k=9)).capitalize() + "." for _ in range(rng.randint(1, 5)))
    bad = lambda: "\n".join("!! ".join(rng.choices(words, k=9)).upper() for _ in range(rng.randint(1, 5)))
    texts = [good().encode() for _ in range(60)] + [bad().encode() for _ in range(20)]
    model = QualityModel().fit(texts, [1] * 60 + [0] * 20)
    rows = [(1, good()) for _ in range(20)] + [(0, bad()) for _ in range(20)] + [(None, None), (None, "")]
    got = score_quality(spark.createDataFrame(rows, "label int, text string"), model).collect()
    assert len(got) == 42 and all(0 <= r.quality_score <= 1 for r in got)
    assert all((r.quality_score >= 0.5) == r.label for r in got if r.label is not None)


def test_licences_found_inside_texts(spark):
    rng = random.Random(9)
    filler = lambda n: " ".join(f"w{rng.randrange(5000)}" for _ in range(n))
    rows = [(name, f"{filler(rng.randrange(90))}\n{text.upper()}\n{filler(40)}") for name, text in TEMPLATES.items()]
    changed = TEMPLATES["mit"].replace("without limitation", "with limitation")
    rows += [("mit", changed), (None, filler(300)), (None, None), (None, ""), (None, "Permission is hereby granted")]
    got = license_notices(spark.createDataFrame(rows, "name string, text string"), id_col="name").collect()
    assert sorted((r.name, r.license) for r in got) == sorted((name, name) for name, _ in rows if name)
    assert all(r.containment >= 0.8 for r in got)
    assert license_notices(spark.createDataFrame(rows, "name string, text string").where(F.lit(False)), id_col="name").count() == 0


def test_licences_told_apart_by_name_and_version(spark):
    header = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    want = {  # made-up notices
        "Licensed under the MIT License": "mit-line",
        "This tool is distributed under the terms of the MIT license.": "mit-line",
        "licensed under the GNU General Public License, version 2": "gpl-2-line",
        "licensed under the GNU General Public License, version 3": "gpl-3-line",
        "Released under the LGPL v2.1": "lgpl-2.1-line",
        "Available under the Mozilla Public License 2.0": "mpl-2.0-line",
        "SPDX-License-Identifier: ISC": "isc-line",
        "Text licensed under CC BY-SA 4.0": "cc-by-sa-4.0-line",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": "cc-by-4.0-line",
        header.format("General Public License", 2): "gpl-2",
        header.format("General Public License", 3): "gpl-3",
        header.format("Lesser General Public License", "2.1"): "lgpl-2.1",
        header.format("Affero General Public License", 3): "agpl-3",
        "We read about the General Public and its license": None,
    }
    got = license_notices(spark.createDataFrame([(text, f"Intro. {text}\nMore words follow here.") for text in want], "name string, text string"), id_col="name")
    assert sorted((r.name, r.license) for r in got.collect()) == sorted((text, name) for text, name in want.items() if name)


@pytest.mark.parametrize("rare", [5, 100])
def test_phrases_equal_a_direct_parse(rare):
    """Greedy longest phrases, among them letters that the sample lacks, as phrases of their own."""
    rng = random.Random(rare)
    letters = [chr(0x3B1 + i) for i in range(10)] + [chr(0x4E00 + i) for i in range(rare)]
    sample = " ".join("".join(rng.choices(letters, k=4)) for _ in range(400))
    model = LanguageModel({"one": [sample]})
    texts = ["".join(rng.choices([*letters, " ", "x", "щ"], k=rng.randint(1, 60))) for _ in range(300)]
    bits, _ = model.entropies(texts)
    for text, got in zip(texts, bits[:, 0] / model.cost[0]):
        text, at, phrases = re.sub(" +", " ", text), 0, 0
        while at < len(text):
            size = 1
            while at + size < len(text) and text[at : at + size + 1] in sample + " ":
                size += 1
            at, phrases = at + size, phrases + 1
        assert not text.strip() or round(got) == phrases


def test_long_texts_teach_by_all_their_lines(spark):
    """Texts that turn bad after a long clean part, against texts that stay clean."""
    rng = random.Random(15)
    words = ["the", "river", "runs", "past", "old", "stone", "houses"]
    good = lambda n: "\n".join(" ".join(rng.choices(words, k=9)).capitalize() + "." for _ in range(n))
    bad = lambda n: "\n".join("!! ".join(rng.choices(words, k=9)).upper() for _ in range(n))
    rows = [(i, good(600) + "\n" + bad(900) if i % 2 else good(900), i % 2 == 0) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, good boolean")
    model = learn_quality(docs, docs.select("doc_id", F.col("good").cast("int").alias("quality")))
    new = spark.createDataFrame([(good(5), 1), (bad(5), 0)], "text string, label int")
    assert all((r.quality_score > 0.5) == r.label for r in score_quality(new, model).collect())


def test_stretches_of_long_texts(spark):
    text = "\n".join(f"line {i}" for i in range(1000))
    row = spark.createDataFrame([(text,)], "t string").select(spread(F.col("t"), 1000, "\n").alias("a"), spread(F.col("t"), 10**5, "\n").alias("b")).first()
    lines = row.a.split("\n")
    assert row.b == text and 500 < len(row.a) <= 1000
    assert set(lines) <= set(text.split("\n")) and int(lines[0][5:]) < 5 and int(lines[-1][5:]) > 990
