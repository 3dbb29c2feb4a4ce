"""Join helpers that keep broadcasts behind a measured size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Side inputs (stop lists, leagues) are broadcast up to this size in memory.
SIDE_INPUT_MAX_BYTES = 32 * 1024 * 1024
ROW_BYTES = 64  # what a row takes in a join's hash table besides its values


def broadcast_if_bounded(df: DataFrame, max_bytes: int = SIDE_INPUT_MAX_BYTES) -> DataFrame:
    """``broadcast(df)`` when its rows are measured to be small, else ``df`` unchanged.

    The length of input files says little about memory, as repeated values take
    next to no room in Parquet. So one aggregation adds up the length of the rows themselves.
    Above the bound the planner's shuffle join (with adaptive skew handling) takes over.
    """
    row = F.octet_length(F.to_json(F.struct(*df.columns))) + ROW_BYTES
    size = df.agg(F.sum(row)).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df


def join_per_key(rows: DataFrame, values: DataFrame, key: str, weight: str, heavy: int = 10_000) -> DataFrame:
    """``rows`` joined to ``values``, which has one row per ``key``, even if few keys hold most rows.

    ``weight`` says how many rows a key has. Those with more than a ``heavy``-th part of them are fewer than
    ``heavy``, so they are broadcast; the others are shuffled, and none of them is large. Both inputs are read twice.
    """
    total = values.agg(F.sum(weight)).first()[0] or 0
    large = F.col(weight) > total / heavy
    few = F.broadcast(values.where(large))
    rest = rows.join(few.select(key), key, "left_anti").join(values.where(~large), key)
    return rows.join(few, key).unionByName(rest)
