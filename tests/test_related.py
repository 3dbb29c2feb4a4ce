"""Related pages and phrases on small made-up tables."""

import itertools
import random

import pytest

from tallyrank.operators import cocitation
from tallyrank.plans import phrases, related
from tests.helpers import link_rows, title_rows


def test_related_pages_by_hand(spark, make_tables):
    lines = ["1: 10 11 12", "2: 10 11 2", "3: 11 12 12", "4: 10", "5: 10 99", "5: 10 11", "6: 6 6"]  # page 5 was crawled twice
    got = {tuple(r) for r in related.related_pages(spark, make_tables(link_lines=link_rows(lines)), n=1).collect()}
    assert got == {(10, 11, 3, 3 / 5, 1), (11, 10, 3, 3 / 5, 1), (12, 11, 2, 2 / 4, 1)}
    with pytest.raises(ValueError):
        related.related_pages(spark, "", n=0)


@pytest.mark.parametrize(("long", "chunk"), [(200, 256), (6, 256), (6, 6), (0, 3)])
def test_pairs_whatever_counts_as_long(spark, monkeypatch, long, chunk):
    monkeypatch.setattr(cocitation, "LONG", long)
    monkeypatch.setattr(cocitation, "CHUNK", max(chunk, long + 1) if long else chunk)
    rng = random.Random(long)
    lists = {s: sorted(rng.sample(range(40), rng.choice([0, 1, 2, 4, 5, 9, 14])) + [1000] * (s % 3 == 0)) for s in range(60)}
    cited, together = {}, {}
    for pages in lists.values():
        for p in pages:
            cited[p] = cited.get(p, 0) + 1
        for pair in itertools.combinations(pages, 2):
            together[pair] = together.get(pair, 0) + 1
    got = cocitation.cited_together(spark.createDataFrame(list(lists.items()), "source bigint, pages array<bigint>")).collect()
    assert len(got) == len({(r.a, r.b) for r in got})
    assert {(r.a, r.b): (r.cited_a, r.cited_b, r.together) for r in got} == {
        (a, b): (cited[a], cited[b], n) for (a, b), n in together.items() if n > 1
    }


def _shuffled(node):
    """Rows written by the shuffles of an executed plan."""
    written = node.metrics().get("shuffleRecordsWritten")
    children = node.children()
    return (written.get().value() if written.isDefined() else 0) + sum(_shuffled(children.apply(k)) for k in range(children.size()))


def test_pairs_of_one_source_are_not_shuffled(spark):
    n = 60  # the rows and columns of a square of pages: each page is in two lists, and no two lists share two pages
    lists = [list(range(k * n, k * n + n)) for k in range(n)] + [list(range(k, n * n, n)) for k in range(n)]
    lists.append([0, 1])
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        pairs = cocitation.cited_together(spark.createDataFrame(list(enumerate(lists)), "source bigint, pages array<bigint>"))
        assert [tuple(r) for r in pairs.collect()] == [(0, 1, 3, 3, 2)]
        assert _shuffled(pairs._jdf.queryExecution().executedPlan()) < n * n * (n - 1) / 5
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def test_phrases_by_hand(spark, make_tables):
    lines = ["New_York", "new york", "NEW,_york_of York", "York", "old of york", "old tower", None, "_", "the"]
    rows = title_rows(lines)
    folder = make_tables(title_lines=[*rows, rows[0]], stopwords=["of", "the"])
    got = [tuple(r) for r in phrases.title_phrases(spark, folder).collect()]
    assert got == [("new", "york", 3, 3 * 4 / (3 * 3))]
    assert {(r.first, r.second, r.cnt) for r in phrases.title_phrases(spark, folder, least=1).collect()} == {("new", "york", 3), ("old", "tower", 1)}
