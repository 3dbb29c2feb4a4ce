"""Plan shapes: built-in expressions only, take-ordered top-n, broadcast stop list, pruned scans."""

import re

import pytest

from tallyrank.plans import links, titles


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def test_no_python_in_plans(spark, small):
    for df in (titles.title_word_count(spark, small), links.page_in_degree(spark, small)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_n_is_take_ordered(spark, small):
    assert "TakeOrderedAndProject" in _plan(titles.top_title_words(spark, small))
    assert "TakeOrderedAndProject" in _plan(links.top_popular_pages(spark, small))


def test_stop_words_are_broadcast(spark, small):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert "BroadcastHashJoin" in _plan(titles.title_word_count(spark, small))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_scan_reads_only_needed_columns(spark, small):
    plan = _plan(links.page_in_degree(spark, small))
    assert "ReadSchema: struct<line:string>" in plan or "struct<line:string>" in plan


def test_tasks_that_count_links_by_day_grow_with_the_lines(spark, small, monkeypatch):
    want = links.top_linked_pages_per_day(spark, small).collect()
    monkeypatch.setattr(links, "TEXT_PER_TASK", 2000)
    top = links.top_linked_pages_per_day(spark, small)
    tasks = re.search(r"hashpartitioning\(day#\d+, target_id#\d+L, (\d+)\), REPARTITION_BY_NUM", _plan(top))
    assert int(tasks[1]) > 30 and sorted(top.collect()) == sorted(want)
