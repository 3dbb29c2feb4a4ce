"""Bounded parts of long texts, from all over them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def spread(text: Column, most: int, unit_end: str, stretches: int = 10) -> Column:
    """``text``, or of a longer one about ``most`` characters in stretches from its start to its end.

    Stretches begin and end where a unit (line or word) does, as far as they hold a ``unit_end``.
    """
    size = most // stretches
    step = (F.length(text) - size) / (stretches - 1)
    edges = f"\\A[^{unit_end}]*{unit_end}|{unit_end}[^{unit_end}]*\\z"
    parts = F.transform(
        F.sequence(F.lit(0), F.lit(stretches - 1)),
        lambda i: F.regexp_replace(F.substring(text, F.floor(i * step).cast("int") + 1, F.lit(size)), edges, ""),
    )
    return F.when(F.length(text) <= most, text).otherwise(F.array_join(parts, unit_end))
