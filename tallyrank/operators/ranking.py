"""Top-n selection and competition ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Counts from which the compatible tie order prefers the smaller key.
COMPAT_TIE_FLIP = 128


def check_n(n: int) -> int:
    if not isinstance(n, int) or n < 1:
        raise ValueError(f"n must be an integer >= 1, got {n!r}")
    return n


def top_n(df: DataFrame, n: int, key: str, count: str = "cnt", compat: bool = False) -> DataFrame:
    """The ``n`` rows with the highest ``count``; the greater ``key`` wins ties.

    With ``compat=True`` the smaller key wins ties among counts of 128 or more.
    Planned as a take-ordered: every partition keeps its own best ``n`` and
    only those travel, so no full sort or shuffle of ``df`` happens. Rows come
    back in ascending count, then key.
    """
    check_n(n)
    c, k = F.col(count), F.col(key)
    if compat:
        order = [
            c.desc(),
            F.when(c < COMPAT_TIE_FLIP, k).desc_nulls_last(),
            F.when(c >= COMPAT_TIE_FLIP, k).asc_nulls_last(),
        ]
    else:
        order = [c.desc(), k.desc()]
    return df.orderBy(*order).limit(n).orderBy(c.asc(), k.asc())


def top_n_per_group(
    df: DataFrame, groups: Sequence[str], n: int, key: str, count: str = "cnt"
) -> DataFrame:
    """Per group, the ``n`` rows with the highest ``count`` (greater key wins ties), with ``rank``.

    A ``row_number() <= n`` filter lets Spark cut each group to ``n`` rows on
    the map side before the shuffle (window group limit).
    """
    check_n(n)
    w = Window.partitionBy(*groups).orderBy(F.col(count).desc(), F.col(key).desc())
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def rank_by_smaller(
    df: DataFrame,
    value: str = "cnt",
    groups: Sequence[str] = (),
    out: str = "rank",
    distinct_out: str | None = None,
    small: bool = True,
) -> DataFrame:
    """Add ``out`` = number of rows of the same group with a strictly smaller ``value``.

    Ties share a rank and leave a gap (a 0-based competition rank). Rather than
    sorting all rows in one window, it counts rows per distinct value, takes a
    running total over that histogram and joins it back. ``value`` has to be a
    count: k distinct counts stand for at least k * (k - 1) / 2 things counted, so the
    histogram of in-degrees has below sqrt(2 * links) + 1 rows, which bounds what is
    broadcast. ``distinct_out``, if given, receives the number of distinct values in the group.
    With ``small=False``, for many groups, the planner chooses the join.
    """
    hist = df.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_rows"))
    ordered = Window.partitionBy(*groups).orderBy(value)
    cols = [
        *groups,
        value,
        F.coalesce(
            F.sum("_rows").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).cast("bigint").alias(out),
    ]
    if distinct_out is not None:
        cols.append(F.count(F.lit(1)).over(Window.partitionBy(*groups)).cast("bigint").alias(distinct_out))
    ranks = hist.select(*cols)
    return df.join(F.broadcast(ranks) if small else ranks, [*groups, value])


def compat_league_ranks(ranked: DataFrame, rank: str = "rank", distinct: str = "distinct_values") -> DataFrame:
    """Ranks in the legacy league output, kept for consumers that depend on it.

    With r the correct rank and D the number of distinct values in the group:
    a rank of 1 is shown as 0, and members with r > D are left out.
    """
    r = F.col(rank)
    return ranked.where(r <= F.col(distinct)).withColumn(
        rank, F.when(r == 1, F.lit(0)).otherwise(r).cast("bigint")
    )
