"""Suffix sorting and the removal of repeated passages, against direct versions of both."""

import random

from hypothesis import given
from hypothesis import strategies as st

from tallyrank.llm import repeated_text
from tallyrank.llm.repeated_text import LENGTH, remove_repeats
from tallyrank.llm.suffixes import suffix_array


@given(st.lists(st.integers(0, 3), max_size=40))
def test_suffix_array_orders_all_suffixes(text):
    assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def removed_directly(texts):
    seen, out = set(), {}
    for doc in sorted(texts):
        data = (texts[doc] or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - LENGTH + 1):
            if data[p : p + LENGTH] in seen:
                gone[p : p + LENGTH] = b"\1" * LENGTH
            seen.add(data[p : p + LENGTH])
        runs = len(bytes(gone).replace(b"\0", b" ").split())
        out[doc] = (sum(gone), runs, bytes(b for b, g in zip(data, gone) if not g))
    return out


def test_same_bytes_removed_as_by_direct_search(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 8))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    passages = [prose(40) for _ in range(5)]
    texts = {0: None, 1: "", 2: "short", 3: "x" * 1500, 4: "ab" * 700, 5: "x" * 99, 6: "x" * 100}
    for doc in range(10, 130):
        parts = [prose(rng.randint(0, 60)) for _ in range(3)]
        if doc % 3 == 0:
            parts.insert(1, rng.choice(passages)[rng.randint(0, 60) :])
        texts[doc] = " ".join(parts)
    for doc in range(130, 190):  # copies, exact and with one word changed
        text = texts[doc - 110].split(" ")
        if doc % 2:
            text[rng.randrange(len(text))] = "changed"
        texts[doc] = " ".join(text)
    rows = [(doc, text, "spare") for doc, text in texts.items()]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, start string").repartition(7)
    got = {r.doc_id: (r.repeats.removed, r.repeats.spans, bytes(r.repeats.kept)) for r in remove_repeats(docs).collect()}
    assert got == removed_directly(texts)


def test_passage_of_every_document(spark, monkeypatch):
    rng = random.Random(9)
    prose = lambda n: "".join(rng.choices("abcde ", k=n))
    header, other = prose(330), prose(200)
    texts = {doc: prose(rng.randint(0, 150)) + header[rng.randint(0, 9) :] + prose(rng.randint(0, 150)) for doc in range(700)}
    texts |= {doc: texts[doc - 650] + other for doc in range(700, 800)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(9)
    want = removed_directly(texts)
    for crowd, common in ((4_000, 10**9), (20, 10**9), (4_000, 15)):  # by sorting, as counted, and as sampled
        monkeypatch.setattr(repeated_text, "CROWD", crowd)
        monkeypatch.setattr(repeated_text, "COMMON", common)
        got = {r.doc_id: (r.repeats.removed, r.repeats.spans, bytes(r.repeats.kept)) for r in remove_repeats(docs).collect()}
        assert got == want


def test_odd_rows(spark):
    text = "".join(chr(97 + i * i % 23) for i in range(230))
    rows = [(None, text), (1, text), (1, text), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = sorted(remove_repeats(docs).select("repeats.removed").collect())
    repeated_inside = removed_directly({1: text})[1][0]
    assert [r.removed for r in got] == sorted([0, repeated_inside, repeated_inside, 0])
    assert remove_repeats(docs.limit(0)).count() == 0
