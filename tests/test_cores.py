"""Regions around the largest core, against the reach of every single page on small made-up graphs."""

import random

import pytest

from tallyrank.operators import cores
from tallyrank.operators.cores import core_regions


def regions_directly(pages, links):
    reach = {}
    for page in pages:
        seen, open_pages = {page}, [page]
        while open_pages:
            at = open_pages.pop()
            new = {b for a, b in links if a == at} - seen
            seen |= new
            open_pages += new
        reach[page] = seen
    cores = {frozenset(q for q in reach[p] if p in reach[q]) for p in pages}
    core = max(cores, key=lambda c: (len(c), -min(c)))
    one = min(core)
    return {(p, "core" if p in core else "out" if p in reach[one] else "in" if one in reach[p] else "apart") for p in pages}


def ring(*pages):
    return list(zip(pages, pages[1:] + pages[:1]))


rng = random.Random(2)
GRAPHS = {
    "sparse": [(rng.randrange(60), rng.randrange(60)) for _ in range(75)],
    "no core": [(5, 4), (5, 6), (6, 3), (3, 3), (4, 3)],
    # The best linked page lies in a smaller core than the one found last; two cores are equally large.
    "several cores": ring(1, 2) * 2 + [(1, p) for p in range(10, 20)] + [(p, 2) for p in range(30, 40)] + ring(10, 11, 12, 13) + ring(30, 31, 32, 33) + [(33, 50), (51, 10)],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_regions_equal_the_reach_of_each_page(spark, name):
    links = GRAPHS[name]
    pages = {p for link in links for p in link} | {99}
    frame = spark.createDataFrame([(p,) for p in pages], "page_id bigint")
    got = core_regions(frame, spark.createDataFrame(links + links[:3], "src bigint, dst bigint")).collect()
    assert len(got) == len(pages) and {tuple(r) for r in got} == regions_directly(pages, links)


def test_no_pages(spark):
    assert core_regions(spark.createDataFrame([], "page_id bigint"), spark.createDataFrame([], "src bigint, dst bigint")).count() == 0


def test_a_graph_with_one_core_is_searched_once(spark, monkeypatch):
    searches = []
    monkeypatch.setattr(cores, "reached", lambda *a, search=cores.reached: searches.append(a) or search(*a))
    links = [*ring(1, 2, 3, 4), (4, 5)]
    got = core_regions(spark.createDataFrame([(p,) for p in range(1, 6)], "page_id bigint"), spark.createDataFrame(links, "src bigint, dst bigint"))
    assert {tuple(r) for r in got.collect()} == {(1, "core"), (2, "core"), (3, "core"), (4, "core"), (5, "out")}
    assert len(searches) == 1
