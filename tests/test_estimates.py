"""Estimates within their stated error bounds, checked against exact counts."""

import pytest

from tallyrank.plans import estimates, links, titles


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return f"{data_root}/sf0.01"


def test_distinct_words_within_five_percent(spark, tables_dir):
    exact = titles.distinct_word_totals(spark, tables_dir).collect()[0].words
    est = estimates.approx_distinct_words(spark, tables_dir).collect()[0].words
    assert abs(est - exact) <= 0.05 * exact


def test_heavy_hitters_within_bounds(spark, tables_dir):
    exact = {r.word: r.cnt for r in titles.word_counts(spark, tables_dir, drop_empty=True).collect()}
    total = sum(exact.values())
    cn = sorted(exact.values(), reverse=True)[9]
    top = estimates.approx_top_title_words(spark, tables_dir).collect()
    assert len(top) == 10
    returned = {r.word for r in top}
    assert all(w in returned for w, c in exact.items() if c > cn + 0.001 * total)
    assert all(exact[r.word] >= cn - 0.001 * total and abs(r.cnt - exact[r.word]) <= 0.001 * total for r in top)


def test_count_min_never_under_counts(spark, tables_dir):
    exact = {r.word: r.cnt for r in titles.word_counts(spark, tables_dir, drop_empty=True).collect()}
    total = sum(exact.values())
    est = {r.word: r.cnt for r in estimates.word_count_sketch(spark, tables_dir).collect()}
    assert est.keys() == exact.keys()
    assert all(est[w] >= c for w, c in exact.items())
    assert sum(est[w] - c <= 0.0005 * total for w, c in exact.items()) >= 0.99 * len(exact)


def test_quantiles_within_rank_error(spark, tables_dir):
    values = sorted(r.cnt for r in links.page_in_degree(spark, tables_dir).collect())
    p = len(values)
    for r in estimates.approx_in_degree_quantiles(spark, tables_dir).collect():
        assert sum(v <= r.value for v in values) >= (r.q - 0.001) * p
        assert sum(v < r.value for v in values) <= (r.q + 0.001) * p


def test_most_linked_pages_within_bounds(spark, tables_dir):
    exact = {r.page_id: r.cnt for r in links.page_in_degree(spark, tables_dir).collect()}
    total = sum(exact.values())
    cn = sorted(exact.values(), reverse=True)[9]
    top = {r.page_id: r.cnt for r in estimates.approx_top_popular_pages(spark, tables_dir).collect()}
    assert len(top) == 10
    assert all(page in top for page, c in exact.items() if c > cn + 0.001 * total)
    assert all(exact[page] >= cn - 0.001 * total and abs(c - exact[page]) <= 0.001 * total for page, c in top.items())


def test_sample_scales_counts(spark, tables_dir):
    exact = {r.word: r.cnt for r in titles.word_counts(spark, tables_dir, drop_empty=True).collect()}
    found = {r.word: r.cnt for r in estimates.sampled_word_count(spark, tables_dir, p=0.5).collect()}
    assert 0 < len(found) < len(exact) and found.keys() <= exact.keys()
    # The most frequent words stand in hundreds of lines, so half of these tell their counts well.
    frequent = sorted(exact, key=exact.get, reverse=True)[:20]
    assert all(abs(found[word] - exact[word]) <= 0.3 * exact[word] for word in frequent)
    assert abs(sum(found[word] for word in frequent) - sum(exact[word] for word in frequent)) <= 0.1 * sum(exact[word] for word in frequent)
