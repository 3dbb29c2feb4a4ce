"""Crawl sessions from a stream that stops and goes on, against sessions found in plain Python."""

import datetime
import os
import random

from tallyrank.sources import paths
from tallyrank.streaming.links import crawl_session_stream
from tests.helpers import LINK_SCHEMA, T0

HOUR = datetime.timedelta(hours=1)


def deliver(spark, folder, day, rows):
    """One made-up file per arrival day, older ones first."""
    spark.createDataFrame(rows, LINK_SCHEMA).coalesce(1).write.parquet(f"{folder}/day={day:03d}")
    for name in os.listdir(f"{folder}/day={day:03d}"):
        os.utime(f"{folder}/day={day:03d}/{name}", (10**9 + day, 10**9 + day))


def sessions_of(crawls):
    found = []
    for page, at in sorted(crawls):
        if found and found[-1][0] == page and at - found[-1][2] <= 6 * HOUR:
            found[-1][2:] = [at, found[-1][3] + 1]
        else:
            found.append([page, at, at, 1])
    return {tuple(f) for f in found}


def test_sessions_survive_a_stop(spark, tmp_path):
    rng = random.Random(2)
    folder, work = f"{tmp_path}/in", f"{tmp_path}/work"
    crawls, days = set(), {}
    for i in range(900):
        page, fetched = rng.randrange(12), T0 + rng.randrange(60 * 24) * HOUR
        late = rng.choice([0, 0, 0, 1, 5, 20, 22])
        arrived = fetched + datetime.timedelta(days=late)
        line = rng.choice([f"{page}: 5 6", f"{page}:", f"{page}: 5", "bad line"])
        rows = days.setdefault((arrived - T0).days, [])
        rows += [(i, "a", i, line, fetched, arrived)] * rng.choice([1, 1, 2])
        if late < 22 and line != "bad line":
            crawls.add((page, fetched))
    end = T0 + datetime.timedelta(days=200)
    ordered = sorted(days)
    for day in ordered[:40]:
        deliver(spark, folder, day, days[day])
    some = {tuple(r) for r in crawl_session_stream(spark, folder, work, files_per_batch=5).collect()}
    assert 0 < len(some) and some <= sessions_of(crawls)
    for day in ordered[40:]:
        deliver(spark, folder, day, days[day])
    deliver(spark, folder, 200, [(-1, "a", 0, "0:", end, end)])  # the crawl that lets all other sessions close
    got = [tuple(r) for r in crawl_session_stream(spark, folder, work, files_per_batch=5).collect()]
    assert len(got) == len(set(got)) and set(got) == sessions_of(crawls)
    assert paths.exists(spark, f"{work}/checkpoint/state")
