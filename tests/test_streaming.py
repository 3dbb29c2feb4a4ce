"""Streaming jobs: results equal the batch jobs, and a restart neither loses nor repeats rows."""

import collections
import datetime

import pytest
from pyspark.sql import functions as F

from tallyrank.plans import links, titles
from tallyrank.streaming import links as link_streams
from tallyrank.streaming import titles as title_streams
from tallyrank.streaming.common import LINK_STREAM_SCHEMA, TITLE_STREAM_SCHEMA


def _bag(df):
    return collections.Counter(str(tuple(r)) for r in df.collect())


def _deliver(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}")


T = datetime.datetime(2026, 2, 1, 8, 0)


def _titles(day, texts, lag_days=0):
    at = T + datetime.timedelta(days=day)
    return [
        (day * 100 + i, "t.txt", i, text, at - datetime.timedelta(days=lag_days), at + datetime.timedelta(minutes=i))
        for i, text in enumerate(texts)
    ]


def test_word_count_stream_restarts(spark, tmp_path, make_tables):
    stream_dir, work = str(tmp_path / "in"), str(tmp_path / "work")
    first = _titles(0, ["The_Red_Fox", "red,,blue"])
    second = _titles(1, ["", "Fox's_den", "red"])
    stops = spark.createDataFrame([(1, "the")], "entry_no bigint, word string")
    _deliver(spark, first, TITLE_STREAM_SCHEMA, stream_dir, "day1")
    title_streams.word_count_stream(spark, stream_dir, stops, work, files_per_batch=1)
    _deliver(spark, second, TITLE_STREAM_SCHEMA, stream_dir, "day2")
    got = title_streams.word_count_stream(spark, stream_dir, stops, work, files_per_batch=1)
    folder = make_tables(title_lines=first + second, stopwords=["the"])
    assert _bag(got) == _bag(titles.title_word_count(spark, folder))


def test_hourly_counts_keep_all_rows_but_the_late_ones(spark, tmp_path):
    stream_dir, work = str(tmp_path / "in"), str(tmp_path / "work")
    far = [(1, "t.txt", 1, "future", T + datetime.timedelta(days=4000), T)]
    _deliver(spark, far + _titles(0, ["alpha alpha", "alpha"]), TITLE_STREAM_SCHEMA, stream_dir, "a")
    _deliver(spark, _titles(30, ["beta"]) + _titles(31, ["gamma"], lag_days=25), TITLE_STREAM_SCHEMA, stream_dir, "b")
    _deliver(spark, _titles(1, ["alpha"], lag_days=1), TITLE_STREAM_SCHEMA, stream_dir, "c")
    stops = spark.createDataFrame([], "entry_no bigint, word string")
    got = title_streams.hourly_word_count_stream(spark, stream_dir, stops, work, files_per_batch=1)
    day = datetime.timedelta(days=1)
    assert {tuple(r) for r in got.collect()} == {(T, "alpha", 4), (T + 30 * day, "beta", 1), (T + 4000 * day, "future", 1)}


def test_in_degree_stream_restarts_and_quarantines(spark, tmp_path, make_tables):
    stream_dir, work = str(tmp_path / "in"), str(tmp_path / "work")
    first = [(1, "l", 1, "1: 2 3", T, T), (2, "l", 2, "bad line", T, T)]
    second = [(3, "l", 3, "2: 3", T, T + datetime.timedelta(days=1)), (1, "l", 1, "1: 2 3", T, T)]
    _deliver(spark, first, LINK_STREAM_SCHEMA, stream_dir, "a")
    link_streams.in_degree_stream(spark, stream_dir, work, files_per_batch=1)
    _deliver(spark, second, LINK_STREAM_SCHEMA, stream_dir, "b")
    got = link_streams.in_degree_stream(spark, stream_dir, work, files_per_batch=1)
    folder = make_tables(link_lines=first + second)
    assert _bag(got) == _bag(links.page_in_degree(spark, folder))
    assert [r.line_id for r in link_streams.quarantined_lines(spark, work).collect()] == [2]
    assert {r.page_id for r in link_streams.orphans_of(got).collect()} == {1}


def test_parsed_ingest_drops_redelivered_ids(spark, tmp_path):
    stream_dir, work = str(tmp_path / "in"), str(tmp_path / "work")
    rows = [(1, "l", 1, "1: 2", T, T), (2, "l", 2, "2:", T, T)]
    _deliver(spark, rows, LINK_STREAM_SCHEMA, stream_dir, "a")
    _deliver(spark, rows[:1], LINK_STREAM_SCHEMA, stream_dir, "b")
    got = link_streams.parsed_ingest_stream(spark, stream_dir, work, files_per_batch=1)
    assert sorted(r.line_id for r in got.collect()) == [1, 2]
    again = link_streams.parsed_ingest_stream(spark, stream_dir, work, files_per_batch=1)
    assert sorted(r.line_id for r in again.collect()) == [1, 2]


def test_trending_windows(spark):
    hourly = spark.createDataFrame(
        [(datetime.datetime(2026, 1, 2, 5), "a", 2), (datetime.datetime(2026, 1, 2, 6), "b", 1)],
        "window_start timestamp_ntz, word string, cnt bigint",
    )
    got = title_streams.trending_words(hourly, n=5)
    per = collections.Counter(r.window_start for r in got.collect())
    assert len(per) == 25
    first = got.where(F.col("window_start") == F.lit(datetime.datetime(2026, 1, 2, 5)).cast("timestamp_ntz"))
    assert sorted((r.word, r.cnt, r.rank) for r in first.collect()) == [("a", 2, 1), ("b", 1, 2)]


def test_daily_in_degree_ignores_rows_beyond_lateness(spark, tmp_path):
    stream_dir, work = str(tmp_path / "in"), str(tmp_path / "work")
    day = datetime.timedelta(days=1)
    rows = [
        (1, "l", 1, "1: 2 2 3", T, T + datetime.timedelta(hours=2)),
        (2, "l", 2, "4: 2", T + day, T + day),
        (3, "l", 3, "5: 2", T, T + 25 * day),
        (4, "l", 4, "6: 2", None, T),
        (5, "l", 5, "bad", T, T),
    ]
    _deliver(spark, rows[:2], LINK_STREAM_SCHEMA, stream_dir, "a")
    _deliver(spark, rows[2:], LINK_STREAM_SCHEMA, stream_dir, "b")
    got = link_streams.daily_in_degree_stream(spark, stream_dir, work, files_per_batch=1)
    d0, d1 = T.date(), (T + day).date()
    assert _bag(got) == collections.Counter(str(r) for r in [(d0, 2, 2), (d0, 3, 1), (d1, 2, 1)])


def test_top_words_of_a_stream(spark, tmp_path):
    stream_dir = str(tmp_path / "in")
    _deliver(spark, _titles(0, ["red fox", "the red,,blue"]), TITLE_STREAM_SCHEMA, stream_dir, "a")
    _deliver(spark, _titles(1, ["Red_blue", "ant"]), TITLE_STREAM_SCHEMA, stream_dir, "b")
    stops = spark.createDataFrame([(1, "the")], "entry_no bigint, word string")
    got = title_streams.top_words_stream(spark, stream_dir, stops, str(tmp_path / "work"), n=3, files_per_batch=1)
    assert {(r.word, r.cnt) for r in got.collect()} == {("red", 3), ("blue", 2), ("fox", 1)}  # of equal counts the greater word


def test_league_ranks_of_stored_in_degrees(spark):
    degrees = spark.createDataFrame([(1, 5), (2, 0), (3, 5), (4, 9), (5, 1)], "page_id bigint, cnt bigint")
    members = spark.createDataFrame([(1,), (2,), (3,), (4,), (4,), (77,)], "page_id bigint")
    ranks = link_streams.league_ranks_of(degrees, members)
    assert {tuple(r) for r in ranks.collect()} == {(2, 0), (1, 1), (3, 1), (4, 3)}
