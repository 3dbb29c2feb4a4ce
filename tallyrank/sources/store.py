"""Stored tables that grow by committed changes.

Data is written first; a small commit file makes it visible. A stop in between
leaves files that nobody reads, and the same change is simply written again. A
change that is committed is never applied twice. Nothing rewrites the whole table
for each change: changes are merged when the table is read, and folded together in
levels, so that a row is rewritten a few times however many changes follow.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.sources import paths

FOLD_AFTER = 8  # changes of one level that are read one by one before they are folded into one of the next
FINAL = -1  # the level of rows that are never folded again


class MergedTable:
    """A table whose rows are merged by key, kept as a few folders of merged rows.

    ``merge`` turns rows of several changes into one row per key; merging rows that are merged
    already must give the same as merging all at once, in any order. Every commit file holds the whole state, so only
    the newest one is read: the level of each folder in use, and what the kinds of tables below add.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, merge: Callable[[DataFrame], DataFrame] | None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.merge = merge

    def last_commit(self) -> int:
        """Number of the newest commit, or -1."""
        return max((int(n) for n in paths.list_names(self.spark, f"{self.root}/_commits") if n.isdigit()), default=-1)

    def state(self) -> dict:
        last = self.last_commit()
        return {"folders": {}} if last < 0 else json.loads(paths.read_marker(self.spark, f"{self.root}/_commits/{last}"))

    def stored(self, folders: list[str] | None = None) -> DataFrame:
        """The rows of ``folders``, or of all in use, not merged."""
        folders = sorted(self.state()["folders"]) if folders is None else folders
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.root}/{folder}" for folder in folders])

    def current(self) -> DataFrame:
        """One row per key over all committed changes."""
        return self.merge(self.stored()) if self.merge else self.stored()

    def _commit(self, number: int, state: dict) -> None:
        paths.write_marker(self.spark, f"{self.root}/_commits/{number}", json.dumps(state))

    def _write(self, rows: DataFrame, by: str | None = None) -> dict[str, str]:
        """Write ``rows`` to a new folder, or one for each value of ``by``; returns the folders by value."""
        folder = f"rows-{uuid.uuid4().hex}"
        if by is None:
            rows.write.parquet(f"{self.root}/{folder}")
            return {"": folder}
        rows.write.partitionBy(by).parquet(f"{self.root}/{folder}")
        names = paths.list_names(self.spark, f"{self.root}/{folder}")
        return {name.split("=")[1]: f"{folder}/{name}" for name in names if name.startswith(f"{by}=")}

    def _fold(self, folders: dict[str, int]) -> dict[str, str]:
        """Fold crowded levels of ``folders`` in place; returns for each folder that went the one that holds its rows."""
        moved: dict[str, str] = {}
        level = 0
        while self.merge and level <= max(folders.values(), default=FINAL):
            crowd = [folder for folder, at in folders.items() if at == level]
            if len(crowd) >= FOLD_AFTER:
                into = self._write(self.merge(self.stored(crowd)))[""]
                for folder in crowd:
                    del folders[folder]
                folders[into] = level + 1
                moved = {old: into if new in crowd else new for old, new in moved.items()} | dict.fromkeys(crowd, into)
            level += 1
        return moved


class ArrivalLog(MergedTable):
    """Rows derived from each arrival day, one commit per day.

    The state records how many input rows each day had. A later run compares these
    numbers with the input, so rows that arrive late on a day already committed are noticed. Such a day is derived
    anew, together with the days that its rows were folded with.
    """

    def days(self) -> dict[int, tuple[int, str]]:
        """For each committed day (``yyyymmdd``) the input rows it covers and the folder of its rows, if it has any."""
        return {int(day): (n, folder) for day, (n, folder) in self.state().get("days", {}).items()}

    def pending(self, counts: dict[int, int]) -> list[list[int]]:
        """Days of the input that are new or have more rows than when they were committed, in day order.

        Days that can only be replaced together stand in one list. It is an error when the input has lost
        rows of a day that has to be derived anew, as they would be lost here too.
        """
        done = self.days()
        units = [[day] for day in counts if day not in done]
        grown = {day for day, n in counts.items() if day in done and n > done[day][0]}
        units += [[day] for day in grown if not done[day][1]]
        for folder in {done[day][1] for day in grown} - {""}:
            together = sorted(day for day, (_, at) in done.items() if at == folder)
            if lost := [day for day in together if counts.get(day, 0) < done[day][0]]:
                raise ValueError(f"late rows for {sorted(grown & set(together))}, but the input no longer has all rows of {lost}")
            units.append(together)
        return sorted(units)

    def commit(self, units: list[list[int]], counts: dict[int, int], rows: DataFrame) -> None:
        """Store ``rows``, whose column ``arrival_day`` says which day they belong to; each of ``units`` is a commit."""
        written = self._write(rows, "arrival_day")
        number, state = self.last_commit() + 1, self.state()
        days = state.setdefault("days", {})
        for unit in units:
            for day in map(str, unit):
                state["folders"].pop(days.get(day, (0, ""))[1], None)
                days[day] = (counts[int(day)], written.get(day, ""))
                if day in written:
                    state["folders"][written[day]] = 0
            self._commit(number, state)
            number += 1
        if moved := self._fold(state["folders"]):
            state["days"] = {day: (n, moved.get(folder, folder)) for day, (n, folder) in days.items()}
            self._commit(number, state)


class BatchLog:
    """An append-only table whose rows are grouped by the batch that wrote them.

    A batch's rows go to ``batch=<id>`` and become visible once ``_commits/<id>``
    exists; writing a batch again replaces its own folder only.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def committed(self) -> list[int]:
        names = paths.list_names(self.spark, f"{self.root}/_commits")
        return sorted(int(n) for n in names if n.isdigit())

    def is_committed(self, batch: int) -> bool:
        return paths.exists(self.spark, f"{self.root}/_commits/{batch}")

    def rows(self, before: int | None = None, after: int | None = None) -> DataFrame:
        """Rows of committed batches, optionally only those older than ``before`` or newer than ``after``."""
        done = [b for b in self.committed() if (before is None or b < before) and (after is None or b > after)]
        if not done:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *[f"{self.root}/batch={b}" for b in done]
        )

    def append(self, batch: int, rows: DataFrame) -> bool:
        if self.is_committed(batch):
            return False
        rows.write.mode("overwrite").parquet(f"{self.root}/batch={batch}")
        paths.write_marker(self.spark, f"{self.root}/_commits/{batch}", str(batch))
        return True


class CountLog(MergedTable):
    """Counts per key, added up over committed batches, whose numbers rise."""

    def __init__(self, spark: SparkSession, root: str, keys: str):
        names = [column.split()[0] for column in keys.split(",")]
        super().__init__(spark, root, f"{keys}, cnt bigint", lambda rows: rows.groupBy(*names).agg(F.sum("cnt").cast("bigint").alias("cnt")))

    def is_committed(self, batch: int) -> bool:
        return batch <= self.last_commit()

    def add(self, batch: int, counts: DataFrame, finished: Callable[[], Column] | None = None) -> bool:
        """Add the counts of ``batch``; does nothing when it is committed already.

        ``finished`` tells keys that are not expected to get further counts. They leave the
        folders that are folded, which then stay as small as the open keys are. A count that comes for such a key nevertheless is added all the same.
        """
        if self.is_committed(batch):
            return False
        state = self.state()
        folders = state["folders"]
        folders[self._write(counts.select(*self.spark.createDataFrame([], self.schema).columns))[""]] = 0
        if finished is None:
            self._fold(folders)
        elif len(open_ones := [folder for folder, level in folders.items() if level != FINAL]) > FOLD_AFTER:
            rows = self.merge(self.stored(open_ones)).withColumn("finished", F.coalesce(finished(), F.lit(False)))
            parts = self._write(rows, "finished")
            state["folders"] = {folder: FINAL for folder, level in folders.items() if level == FINAL}
            state["folders"] |= {folder: FINAL if value == "true" else 0 for value, folder in parts.items()}
        self._commit(batch, state)
        return True


def committed_output(spark: SparkSession, root: str, write: Callable[[str], None]) -> str:
    """Path of a complete output under ``root``, writing it first when none is committed.

    Each attempt writes into its own new folder; the file ``_COMMITTED`` names the
    attempt that finished. A stopped attempt is never named, so it is never read;
    a later call writes a fresh attempt beside it.
    """
    marker = f"{root.rstrip('/')}/_COMMITTED"
    if paths.exists(spark, marker):
        return f"{root.rstrip('/')}/{paths.read_marker(spark, marker).strip()}"
    attempt = f"attempt-{uuid.uuid4().hex}"
    write(f"{root.rstrip('/')}/{attempt}")
    paths.write_marker(spark, marker, attempt)
    return f"{root.rstrip('/')}/{attempt}"
