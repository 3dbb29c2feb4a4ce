import pytest

from tallyrank.plans import links
from tests.helpers import bag, link_rows

GRAPH = ["1: 2 3 3", "2: 3 7", "3: 2", "4: 4", "5:", "6: 3 ", "1: 8"]


@pytest.fixture
def graph(make_tables):
    leagues = [
        (1, "a", "1"), (2, "a", "5"), (3, "a", "2"), (4, "a", "3"),
        (5, "b", "5"), (6, "b", "2"), (7, "b", "3"),
        (8, "c", "1"), (9, "c", "4"), (10, "c", "7"), (11, "c", "3"),
        (12, "d", "4"), (13, "d", "7"), (14, "d", "8"), (15, "d", "3"),
        (16, "e", "2"), (17, "e", " 2\r"), (18, "e", "99"), (19, "e", "page-12"), (20, "e", "+4"),
    ]
    return make_tables(link_lines=link_rows(GRAPH), league_entries=leagues)


def test_in_degree_covers_sources_and_targets(spark, graph):
    got = dict(tuple(r) for r in links.page_in_degree(spark, graph).collect())
    assert got == {1: 0, 2: 2, 3: 4, 4: 1, 5: 0, 6: 0, 7: 1, 8: 1}


def test_orphans(spark, graph):
    assert sorted(r.page_id for r in links.orphan_pages(spark, graph).collect()) == [1, 5, 6]


def test_top_pages_ascending(spark, graph):
    assert [tuple(r) for r in links.top_popular_pages(spark, graph, n=3).collect()] == [(8, 1), (2, 2), (3, 4)]


@pytest.mark.parametrize(
    "league,ranks,compat",
    [
        ("a", {1: 0, 5: 0, 2: 2, 3: 3}, {1: 0, 5: 0, 2: 2, 3: 3}),
        ("b", {5: 0, 2: 1, 3: 2}, {5: 0, 2: 0, 3: 2}),
        ("c", {1: 0, 4: 1, 7: 1, 3: 3}, {1: 0, 4: 0, 7: 0, 3: 3}),
        ("d", {4: 0, 7: 0, 8: 0, 3: 3}, {4: 0, 7: 0, 8: 0}),
    ],
)
def test_league_ranks(spark, graph, league, ranks, compat):
    assert dict(tuple(r) for r in links.popularity_league(spark, graph, league).collect()) == ranks
    assert dict(tuple(r) for r in links.popularity_league_compat(spark, graph, league).collect()) == compat


def test_dirty_league_entries(spark, graph):
    assert dict(tuple(r) for r in links.popularity_league(spark, graph, "e").collect()) == {2: 1, 4: 0}
    status = {r.entry_id: r.status for r in links.league_entries_validate(spark, graph).collect()}
    assert (status[16], status[17], status[18], status[19], status[20]) == ("ok", "repeat", "absent", "not_integer", "ok")


def test_parse_rules(spark, make_tables):
    # Made-up adjacency lines covering each acceptance and rejection rule.
    lines = [None, "", "   ", " 1: 2", "1:  2", "1: x", "x: 1", "1:2 3", "5:", "0012: 012", "7: 99999999999999999999",
             "8: 1\r", "9:\t3", "10: +4 -5"]
    folder = make_tables(link_lines=link_rows(lines))
    parsed = {r.line_id: (r.page_id, list(r.targets)) for r in links.link_lines_parse(spark, folder).collect()}
    assert parsed == {8: (12, [3]), 9: (5, []), 10: (12, [12]), 14: (10, [4, -5])}
    reasons = {r.line_id: r.reason for r in links.link_quarantine(spark, folder).collect()}
    assert reasons == {
        1: "null", 2: "blank", 3: "blank", 4: "empty_field", 5: "empty_field", 6: "bad_target",
        7: "bad_source", 11: "bad_target", 12: "bad_target", 13: "bad_source",
    }


def test_long_lines_parse(spark, make_tables):
    line = "1: " + " ".join(str(i) for i in range(2, 3500))
    folder = make_tables(link_lines=link_rows([line]))
    assert dict(tuple(r) for r in links.page_in_degree(spark, folder).collect())[3000] == 1


def test_graph_profiles(spark, graph):
    assert bag(links.self_links(spark, graph).collect()) == bag([(4, 1)])
    assert bag(links.repeated_links(spark, graph).collect()) == bag([(1, 3, 2)])
    assert bag(links.target_only_pages(spark, graph).collect()) == bag([(7, 1), (8, 1)])
    assert dict((r.page_id, r.sources) for r in links.page_in_degree_distinct_sources(spark, graph).collect()) == {
        1: 0, 2: 2, 3: 3, 4: 0, 5: 0, 6: 0, 7: 1, 8: 1,
    }
    summary = links.link_graph_summary(spark, graph).collect()[0].asDict()
    assert summary == {
        "valid_lines": 7, "invalid_lines": 0, "pages": 8, "links": 9, "orphans": 3,
        "target_only": 2, "self_links": 1, "repeated_pairs": 1,
    }


def test_rank_of_all_pages(spark, graph):
    got = dict(tuple(r) for r in links.popularity_rank_all_pages(spark, graph).collect())
    assert got == {1: 0, 5: 0, 6: 0, 4: 3, 7: 3, 8: 3, 2: 6, 3: 7}


def test_snapshot_keeps_latest_crawl(spark, make_tables):
    import datetime

    t = datetime.datetime(2026, 1, 1)
    rows = [
        (1, "f", 1, "1: 2", t, t),
        (2, "f", 2, "1: 3", t + datetime.timedelta(days=2), t + datetime.timedelta(days=2)),
        (3, "f", 3, "1: 4", t + datetime.timedelta(days=1), t + datetime.timedelta(days=5)),
        (4, "f", 4, "2: 1", None, t),
    ]
    folder = make_tables(link_lines=rows)
    snap = {r.page_id: list(r.targets) for r in links.link_snapshot(spark, folder).collect()}
    assert snap == {1: [3], 2: [1]}
    assert dict(tuple(r) for r in links.latest_snapshot_in_degree(spark, folder).collect()) == {1: 1, 2: 0, 3: 1}


def test_strict_parsing_fails_on_bad_line(spark, make_tables):
    from tallyrank.operators import graph
    from tallyrank.sources import tables

    folder = make_tables("strict", link_lines=link_rows(["1: 2", "1:  2"]))
    with pytest.raises(Exception, match="empty_field"):
        graph.parse_links(tables.link_lines(spark, folder), on_error="fail").collect()
    assert graph.parse_links(tables.link_lines(spark, folder)).count() == 1


def test_side_list_from_text(spark, tmp_path):
    from tallyrank.operators import tokens
    from tallyrank.sources import text_files

    (tmp_path / "stop.txt").write_bytes(b"the\n\nThe\nof\r\nthe\n")
    words = {r.word for r in tokens.stop_list(text_files.read_list(spark, str(tmp_path / "stop.txt")), col="value").collect()}
    assert words == {"the", "The", "of\r"}
