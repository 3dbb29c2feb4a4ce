"""What the jobs write: file contents, their order, and what is set aside."""

import pytest
from pyspark.sql import functions as F

from tallyrank.plans import links, text_reports, titles
from tallyrank.sources import text_files
from tests.helpers import link_rows, title_rows

TITLES = ["red_fox", "Red,fox", "blue red", "", "the_owl"]
LINES = ["1: 2 3 3", "2: 3", "bad line", "1234567890:1234567890 5", "4: 2", "3: 2 2"]


def written(folder):
    """All lines under a folder, its files taken by name."""
    return [line for f in sorted(folder.glob("part-*")) for line in f.read_text().splitlines()]


def test_title_jobs_write_in_order(spark, make_tables, tmp_path):
    folder = make_tables(title_lines=title_rows(TITLES), stopwords=["the"])
    titles.write_top_title_words(spark, folder, str(tmp_path / "top"), n=2)
    assert written(tmp_path / "top") == ["fox\t2", "red\t3"]
    titles.write_top_title_word_stats(spark, folder, str(tmp_path / "stats"), n=2)
    assert written(tmp_path / "stats") == ["Mean\t2", "Sum\t5", "Min\t2", "Max\t3", "Var\t0"]
    titles.write_title_word_count(spark, folder, str(tmp_path / "words"))
    assert sorted(written(tmp_path / "words")) == ["\t1", "blue\t1", "fox\t2", "owl\t1", "red\t3"]


def test_link_jobs_write_in_order_and_quarantine(spark, make_tables, tmp_path):
    entries = [(i, "mine", str(page)) for i, page in enumerate([3, 1, 2, 4])]
    folder = make_tables(link_lines=link_rows(LINES), league_entries=entries)
    links.write_orphan_pages(spark, folder, str(tmp_path / "orphans"), str(tmp_path / "rejected"))
    assert sorted(written(tmp_path / "orphans")) == ["1", "4"]
    rejected = spark.read.parquet(str(tmp_path / "rejected")).orderBy("line_id").collect()
    assert [(r.line, r.reason) for r in rejected] == [(LINES[2], "bad_source"), (LINES[3], "bad_source")]
    links.write_top_popular_pages(spark, folder, str(tmp_path / "top"), n=2)
    assert written(tmp_path / "top") == ["3\t3", "2\t4"]
    links.write_popularity_league(spark, folder, str(tmp_path / "league"), league="mine")
    assert written(tmp_path / "league") == ["1\t0", "4\t0", "3\t2", "2\t3"]


def test_every_file_is_in_order(spark, tmp_path):
    rows = [(i * 7919 % 400, f"w{i * 7919 % 400}") for i in range(400)]
    frame = spark.createDataFrame(rows, "page_id bigint, word string").repartition(3)
    text_files.write_keys(frame, str(tmp_path / "keys"), "page_id")
    text_files.write_pairs(frame, str(tmp_path / "pairs"), "word", "page_id", sort_within="word")
    for folder, key in (("keys", int), ("pairs", lambda line: line.split("\t")[0].encode())):
        files = [[key(line) for line in f.read_text().splitlines()] for f in (tmp_path / folder).glob("part-*")]
        assert len(files) == 3 and sum(map(len, files)) == 400 and all(keys == sorted(keys) for keys in files)


def test_league_counts_only_mentions_of_members(spark, make_tables):
    folder = make_tables(link_lines=link_rows(LINES), league_entries=[(1, "mine", "3")])
    plan = links.league_in_degrees(spark, folder, "mine")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("LeftSemi") > plan.index("Aggregate")  # the plan is printed from the result down


def test_reports_from_text_equal_those_from_tables(spark, make_tables, tmp_path):
    def text(name, lines):
        (tmp_path / name).write_text("".join(f"{line}\n" for line in lines))
        return str(tmp_path / name)

    got = text_reports.title_reports(spark, text("titles", TITLES), text("stop", ["the"]), text("chars", ["_,"]), str(tmp_path / "t"), n=1)
    assert sorted(tuple(r) for r in got.collect()) == sorted(
        [("words", "", 1), ("words", "blue red", 1), ("words", "fox", 2), ("words", "owl", 1), ("words", "red", 2), ("top", "red", 2)]
        + [("stats", "Mean", 2), ("stats", "Sum", 2), ("stats", "Min", 2), ("stats", "Max", 2), ("stats", "Var", 0)]
    )
    folder = make_tables(title_lines=title_rows(TITLES), stopwords=["the"])
    from_table = titles.title_word_count(spark, folder, delimiters="_,")
    assert {tuple(r) for r in from_table.collect()} == {tuple(r) for r in got.where("report = 'words'").select("key", "value").collect()}
    got = text_reports.link_reports(spark, text("links", LINES), text("league", [" 3\t", "x", "1"]), str(tmp_path / "l"), n=1)
    assert {tuple(r) for r in got.collect()} == {
        ("orphans", 1, None), ("orphans", 4, None), ("top", 2, 4), ("league", 1, 0), ("league", 3, 1)
    }


def test_any_number_of_delimiter_sets(spark, make_tables):
    sets = [("none", ""), *((f"set{i:02}", "_") for i in range(80))]
    folder = make_tables(title_lines=title_rows(["A_b", None]), delimiter_sets=sets)
    got = titles.title_word_count_custom_delimiters(spark, folder)
    assert {tuple(r) for r in got.where("set_name = 'none'").collect()} == {("none", "a_b", 1)}
    assert got.where(F.col("set_name") != "none").count() == 160


def test_file_names_keep_a_plus_sign(spark, tmp_path):
    (tmp_path / "a+b c.txt").write_text("one\ntwo\n")
    rows = text_files.read_numbered_lines(spark, str(tmp_path)).collect()
    assert {tuple(r) for r in rows} == {("a+b c.txt", 1, "one"), ("a+b c.txt", 2, "two")}


def test_keys_with_tabs_are_read_back(spark, tmp_path):
    rows = [("", 1), ("a\tb", 2), ("\t", 3), ("plain", 4)]
    text_files.write_pairs(spark.createDataFrame(rows, "word string, cnt bigint"), str(tmp_path / "out"), "word", "cnt")
    assert {tuple(r) for r in text_files.read_pairs(spark, str(tmp_path / "out"), "word", "cnt").collect()} == set(rows)


def test_a_single_report(spark, tmp_path):
    """Made-up titles and links; only what is asked for is written."""
    for name, text in {"titles": "Red_fox\nred fox\nThe red\n", "stops": "the\n", "chars": "_ \n", "none": "", "links": "1: 2 3\n2: 3\nx\n"}.items():
        (tmp_path / name).write_text(text)
    at = lambda name: str(tmp_path / name)
    top = text_reports.title_reports(spark, at("titles"), at("stops"), at("chars"), at("one"), n=1, reports=["top"])
    assert [tuple(r) for r in top.collect()] == [("top", "red", 3)]
    assert sorted(p.name for p in (tmp_path / "one").iterdir()) == ["top"]
    whole = text_reports.title_reports(spark, at("titles"), at("stops"), at("none"), at("two"), reports=["words"])
    assert {(r.key, r.value) for r in whole.collect()} == {("red_fox", 1), ("red fox", 1), ("the red", 1)}
    orphans = text_reports.link_reports(spark, at("links"), None, at("three"), reports=["orphans"])
    assert [tuple(r) for r in orphans.collect()] == [("orphans", 1, None)]
    with pytest.raises(ValueError):
        text_reports.title_reports(spark, at("titles"), at("stops"), at("chars"), reports=["all"])
