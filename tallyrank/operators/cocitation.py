"""Pairs of pages that several sources cite together.

A list of pages has about half the square of its length in pairs, and most of these occur in no other
list. So pairs are counted where they are formed, and only those found twice leave their task.

For that, pages are dealt into groups, and each two groups have a task, which gets from every list what it holds of
both. A list goes out once for each group at most, whatever its length. Of a page that a great share of all
sources cite, a task only gets the citations that stand beside pages of its other group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.sources.scratch import saved

GROUP = 1 << 23  # citations of the pages of one group, about; two groups fit into a task's memory
LEAST_GROUPS = 5  # so that small inputs keep several tasks busy
LONG = 1 << 20  # pages beside one page, repeats included, above which they are counted in an array instead of sorted
CHUNK = 1 << 22  # pairs formed at a time; more than LONG

PIECES = "i int, j int, a array<bigint>, a_sizes array<int>, b array<bigint>, b_sizes array<int>"


def _deal(groups: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each two groups ``i`` <= ``j``: the pages ``a`` and ``b`` that lists with both have of them, and how many each list has.

    For a group with itself ``b`` is empty, and ``a`` has the lists with two of its pages or more.
    """
    pages_type, sizes_type = pa.list_(pa.int64()), pa.list_(pa.int32())
    types = [pa.int32(), pa.int32(), pages_type, sizes_type, pages_type, sizes_type]
    schema = pa.schema(list(zip(("i", "j", "a", "a_sizes", "b", "b_sizes"), types)))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            pages = lists.flatten().to_numpy(zero_copy_only=False)
            at = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
            group = (pages.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(groups)
            held, rows = [], []
            for g in range(groups):
                own = group == g
                held.append((pages[own], at[own], np.bincount(at[own], minlength=len(lists)).astype(np.int32)))
            for i, (a, a_at, a_sizes) in enumerate(held):
                if (both := a_sizes > 1).any():
                    rows.append((i, i, a[both[a_at]], a_sizes[both], a[:0], a_sizes[:0]))
                for j, (b, b_at, b_sizes) in enumerate(held[i + 1 :], i + 1):
                    if (both := (a_sizes > 0) & (b_sizes > 0)).any():
                        rows.append((i, j, a[both[a_at]], a_sizes[both], b[both[b_at]], b_sizes[both]))
            columns = zip(*rows) if rows else [[]] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(list(x), t) for x, t in zip(columns, types)], schema=schema)

    return deal


def _places(lists: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places of all pages of the given lists, one list after the other."""
    n = sizes[lists]
    ends = np.cumsum(n)
    return np.repeat(starts[lists] - ends + n, n) + np.arange(ends[-1])


def _count(pieces: pa.Table) -> pa.Table:
    """The pairs of two groups that several lists hold: ``a`` < ``b`` and ``together``."""
    columns = (pa.concat_arrays(pieces[x].chunks) for x in ("a", "a_sizes", "b", "b_sizes"))
    a, a_sizes, b, b_sizes = (x.flatten().to_numpy(zero_copy_only=False) for x in columns)
    itself = not len(b)
    if itself:
        b, b_sizes = a, a_sizes
    sizes = b_sizes.astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    others, b = np.unique(b, return_inverse=True)
    pages, a = np.unique(a, return_inverse=True)
    order = np.argsort(a, kind="stable")
    lists, a = np.repeat(np.arange(len(a_sizes)), a_sizes)[order], a[order]  # the lists that cite each page, page by page
    firsts = np.searchsorted(a, np.arange(len(pages) + 1))
    long = np.add.reduceat(sizes[lists], firsts[:-1]) > LONG
    found = [(np.zeros(0, np.int64),) * 3]

    for page in np.flatnonzero(long):
        own = lists[firsts[page] : firsts[page + 1]]
        together = np.zeros(len(others), np.int64)
        for part in np.split(own, np.flatnonzero(np.diff(np.cumsum(sizes[own]) // CHUNK)) + 1):
            together += np.bincount(b[_places(part, starts, sizes)], minlength=len(others))
        if itself:
            together[: page + 1] = 0
        several = np.flatnonzero(together > 1)
        found.append((np.full(len(several), page), several, together[several]))

    short = ~long[a]
    a, lists = a[short], lists[short]
    ends, first = np.cumsum(sizes[lists]), 0
    while first < len(a):
        last = np.searchsorted(ends, (ends[first - 1] if first else 0) + CHUNK, "right")
        last = np.searchsorted(a, a[last]) if last < len(a) else last  # all lists of a page are counted at once
        part = lists[first:last]
        pairs = np.repeat(a[first:last] * len(others), sizes[part]) + b[_places(part, starts, sizes)]
        if itself:
            pairs = pairs[pairs // len(others) < pairs % len(others)]
        pairs.sort()
        new = np.flatnonzero(np.diff(pairs, prepend=-1))
        together = np.diff(new, append=len(pairs))
        several = together > 1
        found.append((*np.divmod(pairs[new[several]], len(others)), together[several]))
        first = last

    a, b, together = map(np.concatenate, zip(*found))
    a, b = pages[a], others[b]
    return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b), "together": together})


def cited_together(lists: DataFrame) -> DataFrame:
    """``a``, ``b`` (``a`` < ``b``), ``cited_a``, ``cited_b`` and ``together`` of each pair with two common sources or more.

    ``lists`` has one row per ``source`` with the array ``pages``, each page once. ``cited_a`` and ``cited_b`` are the
    numbers of lists with the page, ``together`` of those with both.
    """
    lists = saved(lists.select("pages").where("size(pages) > 0"), "page_lists")
    citations = lists.agg(F.sum(F.size("pages"))).first()[0] or 0
    groups = max(LEAST_GROUPS, -(-citations // GROUP))
    # Little data gives very many pairs here, so the number of tasks is set, not left to their size.
    pieces = lists.where("size(pages) > 1").mapInArrow(_deal(groups), PIECES).repartition(groups * (groups + 1), "i", "j")
    pairs = pieces.groupBy("i", "j").applyInArrow(_count, "a bigint, b bigint, together bigint")
    cited = lists.select(F.explode("pages").alias("page")).groupBy("page").agg(F.count(F.lit(1)).alias("cited"))
    for side in "ab":
        pairs = pairs.join(cited.select(F.col("page").alias(side), F.col("cited").alias(f"cited_{side}")), side)
    return pairs.select("a", "b", "cited_a", "cited_b", "together")
