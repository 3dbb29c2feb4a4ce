"""Column expressions for league files: one page id per line, as typed by people."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyrank.functions.links import is_int64_text


def entry_page(entry: Column) -> Column:
    """The entry with surrounding spaces, tabs and CR removed, read as a 64-bit integer.

    Null when the trimmed text is not an optional sign followed by ASCII digits,
    or does not fit in 64 bits (``page-12``, ``1e6``, empty lines).
    """
    trimmed = F.regexp_replace(entry, r"\A[ \t\r]+|[ \t\r]+\z", "")
    return F.when(is_int64_text(trimmed), trimmed.cast("bigint"))
