"""Resume, restart and round-trip behaviour of the jobs that keep state."""

import collections

import pytest
from pyspark.sql import functions as F

from tallyrank.plans import links, stateful, titles
from tallyrank.sources import paths, store
from tests.helpers import link_rows, title_rows


def _bag(df):
    return collections.Counter(str(tuple(r)) for r in df.collect())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def small(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize(
    "job,expected",
    [
        (stateful.incremental_word_count_merge, titles.title_word_count),
        (stateful.incremental_in_degree_merge, links.page_in_degree),
        (stateful.link_snapshot_upsert, links.link_snapshot),
    ],
)
def test_merges_resume_after_a_stop(spark, small, tmp_path, job, expected):
    work = str(tmp_path / "work")
    partial = _bag(job(spark, small, work, stop_after=2))
    final = job(spark, small, work)
    assert _bag(final) == _bag(expected(spark, small))
    assert partial != _bag(final)
    again = job(spark, small, work)
    assert _bag(again) == _bag(final)


def test_ingest_restart_keeps_each_line_id_once(spark, small, tmp_path):
    work = str(tmp_path / "work")
    stateful.title_ingest_restart(spark, small, work, stop_after=3)
    rows = stateful.title_ingest_restart(spark, small, work)
    ids = [r.line_id for r in rows.select("line_id").collect()]
    assert len(ids) == len(set(ids))
    distinct = spark.read.parquet(f"{small}/title_lines.parquet").dropDuplicates(["line_id"])
    assert _bag(rows) == _bag(distinct)


def test_two_stage_top_reuses_only_committed_counts(spark, small, tmp_path):
    work = str(tmp_path / "work")
    # A stopped first attempt: files without a commit record are never read.
    spark.createDataFrame([("bogus\t999999",)], "value string").write.text(f"{work}/word_counts/attempt-stopped")
    first = stateful.top_title_words_resume(spark, small, work, n=5)
    assert _bag(first) == _bag(titles.top_title_words(spark, small, n=5))
    marker = paths.read_marker(spark, f"{work}/word_counts/_COMMITTED")
    assert marker != "attempt-stopped"
    assert _bag(stateful.top_title_words_resume(spark, small, work, n=5)) == _bag(first)
    assert paths.read_marker(spark, f"{work}/word_counts/_COMMITTED") == marker


def test_two_stage_top_pages_resume_from_saved_counts(spark, tmp_path, make_tables):
    work = str(tmp_path / "work")
    first = stateful.top_popular_pages_resume(spark, make_tables("first", link_lines=link_rows(["1: 2 3 3", "2: 3", "4: 2"])), work, n=2)
    assert {(r.page_id, r.cnt) for r in first.collect()} == {(3, 3), (2, 2)}
    # The saved counts are used again, whatever the tables hold by now.
    again = stateful.top_popular_pages_resume(spark, make_tables("second", link_lines=link_rows(["1: 9"])), work, n=1)
    assert {(r.page_id, r.cnt) for r in again.collect()} == {(3, 3)}


def test_round_trips(spark, small, tmp_path):
    assert _bag(stateful.word_counts_round_trip(spark, small, str(tmp_path / "w"))) == _bag(
        titles.title_word_count(spark, small)
    )
    assert _bag(stateful.in_degree_round_trip(spark, small, str(tmp_path / "d"))) == _bag(
        links.page_in_degree(spark, small)
    )


def test_rows_arriving_late_on_a_stored_day_are_counted(spark, tmp_path, make_tables):
    rows = title_rows(["red fox", "blue", "red"], day_step=1)
    work = str(tmp_path / "work")
    stateful.incremental_word_count_merge(spark, make_tables("first", title_lines=rows), work)
    late = (9, "t", 9, "green", rows[0][4], rows[0][5])
    got = stateful.incremental_word_count_merge(spark, make_tables("second", title_lines=[*rows, late]), work)
    assert {r.word: r.cnt for r in got.collect()} == {"red": 2, "fox": 1, "blue": 1, "green": 1}
    log = store.ArrivalLog(spark, f"{work}/word_counts", "word string, cnt bigint", stateful._summed("word"))
    assert {day: n for day, (n, _) in log.days().items()} == {20260105: 2, 20260106: 1, 20260107: 1}


def test_a_stop_between_two_days_keeps_the_first(spark, tmp_path, make_tables, monkeypatch):
    folder = make_tables(title_lines=title_rows(["red fox", "blue", "red"], day_step=1))
    work = str(tmp_path / "work")
    write, written = paths.write_marker, []

    def stopped(session, path, text=""):
        if len(written) == 1:
            raise RuntimeError("stopped")
        written.append(path)
        write(session, path, text)

    monkeypatch.setattr(paths, "write_marker", stopped)
    with pytest.raises(RuntimeError, match="stopped"):
        stateful.incremental_word_count_merge(spark, folder, work)
    monkeypatch.undo()
    log = store.ArrivalLog(spark, f"{work}/word_counts", "word string, cnt bigint", stateful._summed("word"))
    assert {tuple(r) for r in log.current().collect()} == {("red", 1), ("fox", 1)}
    got = stateful.incremental_word_count_merge(spark, folder, work)
    assert {tuple(r) for r in got.collect()} == {("red", 2), ("fox", 1), ("blue", 1)}


def test_many_days_are_read_from_few_folders(spark, tmp_path, make_tables, monkeypatch):
    monkeypatch.setattr(store, "FOLD_AFTER", 3)
    rows = title_rows([f"red w{i}" for i in range(20)], day_step=1)
    work = str(tmp_path / "work")
    got = stateful.incremental_word_count_merge(spark, make_tables("first", title_lines=rows), work)
    assert {r.word: r.cnt for r in got.collect()} == {"red": 20} | {f"w{i}": 1 for i in range(20)}
    log = store.ArrivalLog(spark, f"{work}/word_counts", "word string, cnt bigint", stateful._summed("word"))
    assert len(log.days()) == 20 and len(log.state()["folders"]) <= 4
    # A late row on a folded day: the days folded with it are derived anew.
    late = (99, "t", 99, "green", rows[0][4], rows[0][5])
    got = stateful.incremental_word_count_merge(spark, make_tables("second", title_lines=[*rows, late]), work)
    assert {r.word: r.cnt for r in got.collect()} == {"red": 20, "green": 1} | {f"w{i}": 1 for i in range(20)}
    # Input that has dropped old days leaves their counts alone, but cannot take late rows for them.
    later = stateful.incremental_word_count_merge(spark, make_tables("third", title_lines=rows[10:]), work)
    assert _bag(later) == _bag(got)
    with pytest.raises(ValueError, match="no longer has all rows"):
        stateful.incremental_word_count_merge(spark, make_tables("fourth", title_lines=[rows[0], late, late]), work)


def test_count_log_adds_each_batch_once_and_folds(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "FOLD_AFTER", 2)
    log = store.CountLog(spark, str(tmp_path / "t"), "k string")
    one = spark.createDataFrame([("a", 1)], "k string, cnt bigint")
    assert [log.add(batch, one) for batch in (0, 0, 1, 2, 3, 4, 4)] == [True, False, True, True, True, True, False]
    assert sorted(log.state()["folders"].values()) == [0, 2]  # four batches folded twice, and the last one
    assert [tuple(r) for r in log.current().collect()] == [("a", 5)]


def test_finished_keys_are_not_rewritten(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "FOLD_AFTER", 1)
    log = store.CountLog(spark, str(tmp_path / "t"), "k int")
    for batch in range(4):
        counts = spark.createDataFrame([(batch, 1), (0, 1)], "k int, cnt bigint")
        log.add(batch, counts, lambda: F.col("k") < batch)
    assert {tuple(r) for r in log.current().collect()} == {(0, 5), (1, 1), (2, 1), (3, 1)}
    still_open = [folder for folder, level in log.state()["folders"].items() if level != store.FINAL]
    assert {tuple(r) for r in log.stored(still_open).collect()} == {(3, 1)}
