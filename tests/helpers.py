import collections
import datetime

from pyspark.sql import SparkSession

TITLE_SCHEMA = (
    "line_id bigint, source_file string, line_no bigint, line string, "
    "published_at timestamp_ntz, ingested_at timestamp_ntz"
)
LINK_SCHEMA = (
    "line_id bigint, source_file string, line_no bigint, line string, "
    "fetched_at timestamp_ntz, ingested_at timestamp_ntz"
)
T0 = datetime.datetime(2026, 1, 5, 10, 0, 0)


def title_rows(lines, day_step=0):
    """Rows of title_lines for the given texts, one arrival per line."""
    out = []
    for i, line in enumerate(lines):
        at = T0 + datetime.timedelta(days=i * day_step, minutes=i)
        out.append((i + 1, "titles/a.txt", i + 1, line, at, at + datetime.timedelta(minutes=5)))
    return out


def link_rows(lines, day_step=0):
    out = []
    for i, line in enumerate(lines):
        at = T0 + datetime.timedelta(days=i * day_step, minutes=i)
        out.append((i + 1, "links/a.txt", i + 1, line, at, at + datetime.timedelta(minutes=5)))
    return out


def write_tables(spark: SparkSession, folder: str, **tables):
    schemas = {
        "title_lines": TITLE_SCHEMA,
        "link_lines": LINK_SCHEMA,
        "stopwords": "entry_no bigint, word string",
        "delimiter_sets": "set_name string, chars string",
        "league_entries": "entry_id bigint, league string, entry string",
    }
    defaults = {
        "title_lines": [],
        "link_lines": [],
        "stopwords": [],
        "delimiter_sets": [("standard", " \t,;.?!-:@[](){}_*/")],
        "league_entries": [],
    }
    defaults.update(tables)
    for name, rows in defaults.items():
        if name == "stopwords" and rows and isinstance(rows[0], str):
            rows = [(i + 1, w) for i, w in enumerate(rows)]
        spark.createDataFrame(rows, schemas[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def bag(rows):
    return collections.Counter(tuple(r) for r in rows)
