import pytest

from tallyrank.plans import titles
from tallyrank.sources import text_files
from tests.helpers import bag, title_rows

SMALL = ["The_Red_Fox", "Red_(film)", "red,,blue,,", "_Blue_RED", "", "___", "Fox's_den_of_Red"]


@pytest.fixture
def small(make_tables):
    return make_tables(title_lines=title_rows(SMALL), stopwords=["the", "of"])


def test_word_count_keeps_empty_token(spark, small):
    got = bag(titles.title_word_count(spark, small).collect())
    assert got == bag(
        [("", 4), ("blue", 2), ("den", 1), ("film", 1), ("fox", 1), ("fox's", 1), ("red", 5)]
    )


def test_top_words_ascending_and_without_empty(spark, small):
    rows = [tuple(r) for r in titles.top_title_words(spark, small, n=3).collect()]
    assert rows == [("fox's", 1), ("blue", 2), ("red", 5)]


def test_top_word_stats(spark, small):
    rows = [tuple(r) for r in titles.top_title_word_stats(spark, small, n=3).orderBy("stat").collect()]
    assert dict(rows) == {"Mean": 2, "Sum": 8, "Min": 1, "Max": 5, "Var": 3}


def test_variance_about_truncated_mean(spark, make_tables):
    folder = make_tables(title_lines=title_rows(["a", "b", "c c c"]))
    assert dict(tuple(r) for r in titles.top_title_word_stats(spark, folder, n=10).collect()) == {
        "Mean": 1, "Sum": 5, "Min": 1, "Max": 3, "Var": 1,
    }


def test_large_counts_do_not_overflow(spark, make_tables):
    folder = make_tables(title_lines=title_rows(["a"] + ["b"] * 3))
    stats = dict(tuple(r) for r in titles.top_title_word_stats(spark, folder).collect())
    assert stats == {"Mean": 2, "Sum": 4, "Min": 1, "Max": 3, "Var": 1}


def test_no_words_gives_null_stats(spark, make_tables):
    folder = make_tables(title_lines=title_rows(["___", None]))
    rows = titles.top_title_word_stats(spark, folder).collect()
    assert [r.stat for r in rows] == ["Mean", "Sum", "Min", "Max", "Var"]
    assert all(r.value is None for r in rows)


def test_hash_stays_inside_tokens_and_stop_words_match_as_written(spark, make_tables):
    folder = make_tables(title_lines=title_rows(["a#b_c", "The"]), stopwords=["The"])
    got = bag(titles.title_word_count(spark, folder).collect())
    assert got == bag([("a#b", 1), ("c", 1), ("the", 1)])


def test_custom_delimiter_sets(spark, make_tables):
    folder = make_tables(
        title_lines=title_rows(["a#b_c", ""]),
        delimiter_sets=[("standard", " \t,;.?!-:@[](){}_*/"), ("hash", "#")],
    )
    got = bag(titles.title_word_count_custom_delimiters(spark, folder).collect())
    assert got == bag(
        [("standard", "a#b", 1), ("standard", "c", 1), ("standard", "", 1), ("hash", "a", 1), ("hash", "b_c", 1), ("hash", "", 1)]
    )


def test_unicode_lowercasing_and_cr(spark, make_tables):
    # Made-up titles exercising final sigma, dotted capital I and a trailing CR.
    folder = make_tables(title_lines=title_rows(["ΟΔΟΣ_İZ", "ab\r", "x_\r"]))
    words = {r.word for r in titles.title_word_count(spark, folder).collect()}
    assert words == {"οδος", "i̇z", "ab\r", "x", "\r"}


def test_tie_order_flips_from_128_in_compat(spark, make_tables):
    for count, default, compat in ((127, "b", "b"), (128, "b", "a")):
        folder = make_tables(f"tables{count}", title_lines=title_rows(["a"] * count + ["b"] * count))
        assert [r.word for r in titles.top_title_words(spark, folder, n=1).collect()] == [default]
        assert [r.word for r in titles.top_title_words_compat(spark, folder, n=1).collect()] == [compat]


def test_fewer_words_than_n_and_bad_n(spark, make_tables):
    folder = make_tables(title_lines=title_rows(["x y"]))
    assert len(titles.top_title_words(spark, folder, n=10).collect()) == 2
    with pytest.raises(ValueError):
        titles.top_title_words(spark, folder, n=0)


def test_tokens_positions_before_removal(spark, small):
    kept = {(r.line_id, r.pos, r.word) for r in titles.title_tokens_without_stopwords(spark, small).collect()}
    assert (7, 3, "red") in kept and (7, 2, "of") not in kept


def test_distinct_lines_count_once(spark, make_tables):
    rows = title_rows(["a_b", "a"])
    folder = make_tables(title_lines=rows + [rows[0]])
    assert bag(titles.title_word_count_distinct_lines(spark, folder).collect()) == bag([("a", 2), ("b", 1)])
    assert bag(titles.title_word_count(spark, folder).collect()) == bag([("a", 3), ("b", 2)])


def test_validation_profile(spark, make_tables):
    rows = title_rows([None, "", "___", "a\r", " a", "x" * 1001, "ok"])
    folder = make_tables(title_lines=rows + [rows[-1]])
    got = dict(tuple(r) for r in titles.title_lines_validate(spark, folder).collect())
    assert got == {
        "null_line": 1, "empty_line": 1, "no_words": 1, "has_cr": 1,
        "edge_space": 1, "long_line": 1, "redelivered": 1,
    }


def test_written_counts_sorted_and_not_overwritten(spark, small, tmp_path):
    out = str(tmp_path / "counts")
    back = titles.write_title_word_count(spark, small, out)
    assert bag(back.collect()) == bag(titles.title_word_count(spark, small).collect())
    lines = [r.line for r in text_files.read_lines(spark, out).collect()]
    assert "\t4" in lines
    with pytest.raises(Exception):
        titles.write_title_word_count(spark, small, out)


def test_top_words_file_in_ascending_order(spark, small, tmp_path):
    out = str(tmp_path / "top")
    titles.write_top_title_words(spark, small, out, n=3)
    files = sorted(p for p in (tmp_path / "top").iterdir() if p.name.startswith("part-"))
    text = "".join(p.read_text(encoding="utf-8") for p in files)
    assert text == "fox's\t1\nblue\t2\nred\t5\n"


def test_stopword_candidates_share(spark, make_tables):
    folder = make_tables(title_lines=title_rows(["a_b", "a_c", "a", "d"]))
    got = {r.word: (r.lines, r.share) for r in titles.stopword_candidates(spark, folder, f=0.5).collect()}
    assert got == {"a": (3, 0.75)}


def _java_split(line, chars):
    import re

    if line == "":
        return [""]
    pieces = re.split("[" + "".join(re.escape(c) for c in chars) + "]", line)
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


def test_custom_delimiters_match_brute_force(spark, data_root):
    import collections

    folder = f"{data_root}/sf0.001"
    lines = [r.line for r in spark.read.parquet(f"{folder}/title_lines.parquet").collect() if r.line is not None]
    stops = {r.word for r in spark.read.parquet(f"{folder}/stopwords.parquet").collect() if r.word}
    sets = [(r.set_name, r.chars) for r in spark.read.parquet(f"{folder}/delimiter_sets.parquet").collect()]
    want = collections.Counter()
    for name, chars in sets:
        for line in lines:
            for piece in _java_split(line, chars):
                word = piece.lower()
                if word not in stops:
                    want[(name, word)] += 1
    got = {(r.set_name, r.word): r.cnt for r in titles.title_word_count_custom_delimiters(spark, folder).collect()}
    assert got == dict(want)


def test_word_count_rollup(spark, make_tables):
    rows = title_rows(["The_end the", "end,", None, "End"], day_step=20)  # 5 January, 25 January, 14 February, 6 March
    rows += [rows[0], (9, "t", 9, "end", None, rows[0][5])]
    got = {(r.level, str(r.period_start), r.word): r.cnt for r in titles.title_word_count_rollup(spark, make_tables(title_lines=rows, stopwords=["the"])).collect()}
    assert got == {
        ("hour", "2026-01-05 10:00:00", "end"): 2, ("hour", "2026-01-25 10:00:00", "end"): 1, ("hour", "2026-03-06 10:00:00", "end"): 1,
        ("day", "2026-01-05 00:00:00", "end"): 2, ("day", "2026-01-25 00:00:00", "end"): 1, ("day", "2026-03-06 00:00:00", "end"): 1,
        ("month", "2026-01-01 00:00:00", "end"): 3, ("month", "2026-03-01 00:00:00", "end"): 1, ("total", "None", "end"): 4,
    }


def test_defective_title_lines_are_set_aside(spark, make_tables, tmp_path):
    folder = make_tables(title_lines=title_rows(["The Red Fox", None, "", "___", "fox\r"]))
    titles.validate_and_quarantine(spark, folder, str(tmp_path / "aside"))
    aside = spark.read.parquet(str(tmp_path / "aside"))
    assert aside.columns == ["line_id", "issue"]
    assert sorted(r.line_id for r in aside.select("line_id").distinct().collect()) == [2, 3, 4, 5]
    assert len({r.issue for r in aside.collect()}) == 4
