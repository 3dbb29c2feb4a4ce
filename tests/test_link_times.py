"""Links over time, worked out by hand and by plain Python on made-up crawls."""

import datetime

import pytest

from tallyrank.operators import ordering
from tallyrank.plans import link_times

DAY = datetime.datetime(2026, 1, 5, 12)


def at(day):
    return None if day is None else DAY + datetime.timedelta(days=day)


def crawl_rows(crawls):
    return [(i, "links/a.txt", i, line, at(day), at(40)) for i, (day, line) in enumerate(crawls)]


@pytest.fixture
def crawled(make_tables):
    lines = [
        (0, "1: 2 3"), (0, "1: 4"), (1, "1: 2"), (2, "1:"), (3, "1: 2 1 2"), (3, "1: 2 1 2"),  # the last row came twice
        (1, "2: 1"), (4, "2: 3"), (5, "2: 1"), (None, "2: 9"), (2, "bad: 1"), (6, "3: 3"),
    ]
    entries = [(1, "few", "2"), (2, "few", " 3\t"), (3, "few", "x"), (4, "few", "77"), (5, "all", "1"), (6, "all", "2"), (7, "all", "02")]
    return make_tables(link_lines=crawl_rows(lines), league_entries=entries)


@pytest.mark.parametrize("block", [2, 4096])
def test_history(spark, crawled, monkeypatch, block):
    monkeypatch.setattr(ordering, "BLOCK", block)
    got = {tuple(r) for r in link_times.link_history(spark, crawled).collect()}
    assert got == {
        (1, 2, at(0), at(2), 2), (1, 3, at(0), at(1), 1), (1, 4, at(0), at(1), 1), (1, 2, at(3), None, 1), (1, 1, at(3), None, 1),
        (2, 1, at(1), at(4), 1), (2, 3, at(4), at(5), 1), (2, 1, at(5), None, 1), (3, 3, at(6), None, 1),
    }


def test_mutual_periods(spark, crawled):
    got = {tuple(r) for r in link_times.mutual_link_periods(spark, crawled).collect()}
    assert got == {(1, 2, at(1), at(2)), (1, 2, at(3), at(4)), (1, 2, at(5), None)}


def test_rank_history(spark, crawled):
    got = {(r.day.day - DAY.day, r.league, r.page_id): (r.cnt, r["rank"]) for r in link_times.league_rank_history(spark, crawled).collect()}
    few = {0: (1, 1), 1: (2, 1), 2: (2, 1), 3: (6, 1), 4: (6, 2), 5: (6, 2), 6: (6, 3)}  # links to page 2, and to page 3
    want = {(day, "few", 2): (two, int(three < two)) for day, (two, three) in few.items()}
    want |= {(day, "few", 3): (three, int(two < three)) for day, (two, three) in few.items()}
    one = {0: 0, 1: 1, 2: 1, 3: 3, 4: 3, 5: 4, 6: 4}
    want |= {(day, "all", 1): (n, int(few[day][0] < n)) for day, n in one.items()}
    want |= {(day, "all", 2): (few[day][0], int(n < few[day][0])) for day, n in one.items()}
    assert got == want


def test_runs_across_blocks(spark, monkeypatch):
    """A key that holds nearly all places, with pauses of every kind, in blocks of five."""
    monkeypatch.setattr(ordering, "BLOCK", 5)
    places = {"a": [p for p in range(200) if p % 23 and p not in (55, 60, 64, 99, 100)], "b": [4, 5, 14, 15, 16], "c": [0]}
    rows = spark.createDataFrame([(k, p, p * 10) for k, ps in places.items() for p in ps], "k string, place bigint, v bigint")
    runs = ordering.unbroken_runs(rows, ["k"], {"start": rows.v}, {"stop": rows.v})
    got = sorted((r.k, r.start, r.stop, r.length) for r in runs.collect())
    want = []
    for k, ps in places.items():
        for p in ps:
            if p - 1 not in ps:
                last = p
                while last + 1 in ps:
                    last += 1
                want.append((k, p * 10, last * 10, last - p + 1))
    assert got == sorted(want)


def test_empty_tables(spark, make_tables):
    folder = make_tables()
    for job in (link_times.link_history, link_times.mutual_link_periods, link_times.league_rank_history):
        assert job(spark, folder).count() == 0


def test_only_returned_links_count_as_mutual(spark):
    held = [(1, at(0), 2), (1, at(3), 2), (2, at(1), 1), (1, at(0), 3), (3, at(0), 3), (4, at(0), 3), (4, at(1), 3)]
    got = link_times.links_both_ways(spark.createDataFrame(held, "page_id bigint, fetched_at timestamp_ntz, target_id bigint"))
    assert sorted(map(tuple, got.collect())) == held[:3]
