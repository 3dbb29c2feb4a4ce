"""Near-duplicate groups against a direct comparison of all pairs."""

import itertools
import random
import re

import pytest

from tallyrank.llm import shingle_join
from tallyrank.llm.shingle_join import near_duplicates


def groups_directly(texts, words, percent):
    sets = {}
    for doc, text in texts.items():
        seq = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [tuple(seq[i : i + words]) for i in range(len(seq) - words + 1)] or ([tuple(seq)] if seq else [])
        sets[doc] = set(runs)
    root = {doc: doc for doc in texts}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in itertools.combinations(sorted(sets), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {doc: (len(sets[doc]), find(doc)) for doc in texts}


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80)])
def test_same_groups_as_all_pairs(spark, words, percent):
    rng = random.Random(words)
    vocabulary = [f"w{i}" for i in range(60)] + ["É", "a b", "X-y"]
    texts = {0: None, 1: "", 2: " \t\n", 3: "one two", 4: "One TWO", 5: "two one", 6: "w1 " * 500, 7: "w1 " * 20}
    for family in range(12):
        seed = rng.choices(vocabulary, k=rng.choice([6, 12, 30, 60, 150, 400]))
        for _ in range(25):
            copy = list(seed)
            for _ in range(rng.randint(0, 1 + len(seed) // 25)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            if rng.random() < 0.3:
                seed = copy  # copies of copies drift away from the first one
            texts[100 + len(texts) * 7 % 1009] = rng.choice([" ", "\n"]).join(copy)
    rows = [(doc, text, 1) for doc, text in texts.items()]
    rng.shuffle(rows)
    docs = spark.createDataFrame([*rows, rows[0], (None, "one two", 1)], "doc_id bigint, text string, n int").repartition(5)
    got = near_duplicates(docs, words=words, percent=percent).collect()
    assert len(got) == len(texts)
    want = groups_directly(texts, words, percent)
    assert {r.doc: (r.n, r.component) for r in got} == want
    assert 20 < len({c for _, c in want.values()}) < len(texts) - 50


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


@pytest.mark.parametrize("few", [500, 20])
def test_pages_that_share_a_template(spark, monkeypatch, few):
    """Many pages are almost alike, but only copies of one page link."""
    monkeypatch.setattr(shingle_join, "FEW", few)
    rng = random.Random(6)
    template = [f"t{i}" for i in range(100)]
    texts = {}
    for page in range(700 if few == 500 else 120):
        own = [f"p{rng.randrange(10**6)}" for _ in range(rng.choice([12, 20, 26]))]
        for copy in range(1 + page % 2):
            changed = list(own)
            if copy:
                changed[-1] = "changed"
            texts[len(texts)] = " ".join(template + changed)
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(4)
    got = {r.doc: (r.n, r.component) for r in near_duplicates(docs).collect()}
    assert got == groups_directly(texts, 5, 80)
