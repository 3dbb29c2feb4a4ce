"""DuckDB SQL stating what the link jobs return, over views named after the input tables."""

# Valid rows with their parsed source and targets, and the rejection reason of the others.
_PARSED = r"""
trimmed AS (
  SELECT line_id, line, fetched_at, ingested_at, regexp_replace(line, ' +$', '') AS t FROM link_lines
),
fielded AS (
  SELECT *, string_split(t, ' ') AS f, replace(string_split(t, ' ')[1], ':', '') AS src FROM trimmed
),
checked AS (
  SELECT *, CASE
    WHEN line IS NULL THEN 'null'
    WHEN t = '' THEN 'blank'
    WHEN regexp_matches(t, '^ |  ') THEN 'empty_field'
    WHEN NOT (regexp_full_match(src, '[+-]?[0-9]+') AND try_cast(src AS BIGINT) IS NOT NULL) THEN 'bad_source'
    WHEN len(list_filter(f[2:], lambda x: NOT (regexp_full_match(x, '[+-]?[0-9]+')
                                          AND try_cast(x AS BIGINT) IS NOT NULL))) > 0 THEN 'bad_target'
  END AS reason FROM fielded
),
parsed AS (
  SELECT line_id, fetched_at, ingested_at, CAST(src AS BIGINT) AS page_id,
         list_transform(f[2:], lambda x: CAST(x AS BIGINT)) AS targets
  FROM checked WHERE reason IS NULL
),
pairs AS (SELECT line_id, fetched_at, ingested_at, page_id, unnest(targets) AS target_id FROM parsed),
expanded AS (
  SELECT page_id, 0 AS weight FROM parsed UNION ALL SELECT target_id, 1 FROM pairs
),
degree AS (SELECT page_id, sum(weight)::BIGINT AS cnt FROM expanded GROUP BY page_id)
"""

_LEAGUE = r"""
members_all AS (
  SELECT DISTINCT league, page_id FROM (
    SELECT league, CASE WHEN regexp_full_match(e, '[+-]?[0-9]+') THEN try_cast(e AS BIGINT) END AS page_id
    FROM (SELECT league, regexp_replace(entry, '^[ \t\r]+|[ \t\r]+$', '', 'g') AS e FROM league_entries))
  WHERE page_id IS NOT NULL
),
member_degree AS (SELECT m.league, d.page_id, d.cnt FROM members_all m JOIN degree d USING (page_id)),
ranked AS (
  SELECT league, page_id, cnt, (rank() OVER (PARTITION BY league ORDER BY cnt) - 1)::BIGINT AS rank,
         count(DISTINCT cnt) OVER (PARTITION BY league) AS d
  FROM member_degree
)
"""

LINK_LINES_PARSE_SQL = f"""WITH {_PARSED} SELECT line_id, page_id, targets FROM parsed"""

LINK_LINES_QUARANTINE_SQL = f"""WITH {_PARSED} SELECT line_id, line, reason FROM checked WHERE reason IS NOT NULL"""

EXPAND_LINKS_SQL = f"""WITH {_PARSED} SELECT page_id, weight::INTEGER AS weight FROM expanded"""

PAGE_IN_DEGREE_SQL = f"""WITH {_PARSED} SELECT page_id, cnt FROM degree"""

ORPHAN_PAGES_SQL = f"""WITH {_PARSED} SELECT page_id FROM degree WHERE cnt = 0"""

TOP_POPULAR_PAGES_SQL = f"""WITH {_PARSED}
SELECT page_id, cnt FROM (SELECT * FROM degree ORDER BY cnt DESC, page_id DESC LIMIT 10) ORDER BY cnt, page_id"""

TOP_POPULAR_PAGES_COMPAT_SQL = f"""WITH {_PARSED}
SELECT page_id, cnt FROM (
  SELECT * FROM degree ORDER BY cnt DESC,
    CASE WHEN cnt < 128 THEN page_id END DESC NULLS LAST,
    CASE WHEN cnt >= 128 THEN page_id END ASC NULLS LAST LIMIT 10)
ORDER BY cnt, page_id"""

POPULARITY_LEAGUE_SQL = f"""WITH {_PARSED}, {_LEAGUE}
SELECT page_id, rank FROM ranked WHERE league = 'tiny'"""

POPULARITY_LEAGUE_COMPAT_SQL = f"""WITH {_PARSED}, {_LEAGUE}
SELECT page_id, CASE WHEN rank = 1 THEN 0 ELSE rank END::BIGINT AS rank
FROM ranked WHERE league = 'tiny' AND rank <= d"""

POPULARITY_LEAGUE_ALL_LEAGUES_SQL = f"""WITH {_PARSED}, {_LEAGUE}
SELECT league, page_id, rank FROM ranked"""

LEAGUE_IN_DEGREES_SQL = f"""WITH {_PARSED}, {_LEAGUE}
SELECT page_id, cnt FROM member_degree WHERE league = 'tiny'"""

LEAGUE_DISTINCT_IN_DEGREES_SQL = f"""WITH {_PARSED}, {_LEAGUE}
SELECT l.league, count(m.page_id)::BIGINT AS members, count(DISTINCT m.cnt)::BIGINT AS degrees
FROM (SELECT DISTINCT league FROM league_entries) l LEFT JOIN member_degree m USING (league)
GROUP BY l.league"""

LEAGUE_ENTRIES_VALIDATE_SQL = f"""WITH {_PARSED},
e AS (
  SELECT entry_id, league,
         CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN try_cast(t AS BIGINT) END AS page_id
  FROM (SELECT *, regexp_replace(entry, '^[ \\t\\r]+|[ \\t\\r]+$', '', 'g') AS t FROM league_entries)
)
SELECT entry_id, league, page_id, CASE
  WHEN page_id IS NULL THEN 'not_integer'
  WHEN entry_id > min(entry_id) OVER (PARTITION BY league, page_id) THEN 'repeat'
  WHEN page_id NOT IN (SELECT page_id FROM degree) THEN 'absent'
  ELSE 'ok' END AS status
FROM e"""

IN_DEGREE_HISTOGRAM_SQL = f"""WITH {_PARSED} SELECT cnt, count(*)::BIGINT AS pages FROM degree GROUP BY cnt"""

POPULARITY_RANK_ALL_PAGES_SQL = f"""WITH {_PARSED}
SELECT page_id, (rank() OVER (ORDER BY cnt) - 1)::BIGINT AS rank FROM degree"""

PAGE_IN_DEGREE_DISTINCT_SOURCES_SQL = f"""WITH {_PARSED}
SELECT d.page_id, count(DISTINCT p.page_id)::BIGINT AS sources
FROM degree d LEFT JOIN pairs p ON p.target_id = d.page_id AND p.page_id <> d.page_id
GROUP BY d.page_id"""

PAGE_OUT_DEGREE_SQL = f"""WITH {_PARSED}
SELECT page_id, count(*)::BIGINT AS lines, sum(len(targets))::BIGINT AS cnt FROM parsed GROUP BY page_id"""

TARGET_ONLY_PAGES_SQL = f"""WITH {_PARSED}
SELECT page_id, cnt FROM degree WHERE page_id NOT IN (SELECT page_id FROM parsed)"""

SELF_LINKS_SQL = f"""WITH {_PARSED}
SELECT page_id, count(*)::BIGINT AS cnt FROM pairs WHERE page_id = target_id GROUP BY page_id"""

REPEATED_LINKS_SQL = f"""WITH {_PARSED}
SELECT page_id, target_id, count(*)::BIGINT AS cnt FROM pairs GROUP BY 1, 2 HAVING count(*) >= 2"""

LINK_GRAPH_SUMMARY_SQL = f"""WITH {_PARSED},
pc AS (SELECT page_id, target_id, count(*) AS c FROM pairs GROUP BY 1, 2)
SELECT
  (SELECT count(*) FROM checked WHERE reason IS NULL)::BIGINT AS valid_lines,
  (SELECT count(*) FROM checked WHERE reason IS NOT NULL)::BIGINT AS invalid_lines,
  (SELECT count(*) FROM degree)::BIGINT AS pages,
  (SELECT coalesce(sum(cnt), 0) FROM degree)::BIGINT AS links,
  (SELECT count(*) FROM degree WHERE cnt = 0)::BIGINT AS orphans,
  (SELECT count(*) FROM degree WHERE page_id NOT IN (SELECT page_id FROM parsed))::BIGINT AS target_only,
  (SELECT coalesce(sum(c), 0) FROM pc WHERE page_id = target_id)::BIGINT AS self_links,
  (SELECT count(*) FROM pc WHERE c >= 2)::BIGINT AS repeated_pairs"""

TOP_LINKED_PAGES_PER_DAY_SQL = f"""WITH {_PARSED},
per_day AS (SELECT CAST(fetched_at AS DATE) AS day, target_id AS page_id, count(*)::BIGINT AS cnt
            FROM pairs WHERE fetched_at IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY cnt DESC, page_id DESC)::INTEGER AS rank FROM per_day)
SELECT day, page_id, cnt, rank FROM r WHERE rank <= 10"""

_WINNERS = """
win AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY fetched_at DESC NULLS LAST,
                                 ingested_at DESC, line_id DESC) AS rn FROM parsed) WHERE rn = 1
)
"""

LINK_SNAPSHOT_SQL = f"""WITH {_PARSED}, {_WINNERS}
SELECT page_id, targets, fetched_at, line_id FROM win"""

LATEST_SNAPSHOT_IN_DEGREE_SQL = f"""WITH {_PARSED}, {_WINNERS},
wx AS (SELECT page_id, 0 AS w FROM win UNION ALL SELECT unnest(targets), 1 FROM win)
SELECT page_id, sum(w)::BIGINT AS cnt FROM wx GROUP BY page_id"""

WINDOWED_IN_DEGREE_DAILY_SQL = f"""WITH {_PARSED}
SELECT CAST(fetched_at AS DATE) AS day, target_id AS page_id, count(*)::BIGINT AS cnt
FROM pairs WHERE fetched_at IS NOT NULL AND ingested_at - fetched_at <= INTERVAL 21 DAY
GROUP BY 1, 2"""

LINK_STREAM_INGEST_SQL = f"""WITH {_PARSED}
SELECT DISTINCT line_id, page_id, targets, fetched_at FROM parsed"""

_HISTORY = r"""
crawls AS (SELECT DISTINCT page_id, fetched_at FROM parsed WHERE fetched_at IS NOT NULL),
ordered AS (
  SELECT *, row_number() OVER w AS no, lead(fetched_at) OVER w AS next_at FROM crawls
  WINDOW w AS (PARTITION BY page_id ORDER BY fetched_at)
),
held AS (
  SELECT *, no - row_number() OVER (PARTITION BY page_id, target_id ORDER BY no) AS run
  FROM (SELECT DISTINCT page_id, fetched_at, target_id FROM pairs WHERE fetched_at IS NOT NULL) JOIN ordered USING (page_id, fetched_at)
),
history AS (
  SELECT page_id, target_id, min(fetched_at) AS valid_from, CASE WHEN bool_or(next_at IS NULL) THEN NULL ELSE max(next_at) END AS valid_to,
         count(*)::BIGINT AS crawls
  FROM held GROUP BY page_id, target_id, run
)
"""

LINK_HISTORY_SQL = f"""WITH {_PARSED}, {_HISTORY} SELECT page_id, target_id, valid_from, valid_to, crawls FROM history"""

MUTUAL_LINK_PERIODS_SQL = f"""WITH {_PARSED}, {_HISTORY}
SELECT a.page_id AS page_a, a.target_id AS page_b, greatest(a.valid_from, b.valid_from) AS linked_from,
       CASE WHEN a.valid_to IS NULL THEN b.valid_to WHEN b.valid_to IS NULL THEN a.valid_to ELSE least(a.valid_to, b.valid_to) END AS linked_until
FROM history a JOIN history b ON a.page_id = b.target_id AND a.target_id = b.page_id AND a.page_id < a.target_id
WHERE (a.valid_to IS NULL OR b.valid_from < a.valid_to) AND (b.valid_to IS NULL OR a.valid_from < b.valid_to)"""

LEAGUE_RANK_HISTORY_SQL = f"""WITH {_PARSED}, {_LEAGUE},
days AS (SELECT DISTINCT fetched_at::DATE AS day FROM parsed WHERE fetched_at IS NOT NULL),
dated AS (
  SELECT fetched_at::DATE AS on_day, page_id, 0 AS weight FROM parsed WHERE fetched_at IS NOT NULL
  UNION ALL SELECT fetched_at::DATE, target_id, 1 FROM pairs WHERE fetched_at IS NOT NULL
),
added AS (SELECT on_day, page_id, sum(weight) AS c FROM dated WHERE page_id IN (SELECT page_id FROM members_all) GROUP BY ALL),
as_of AS (SELECT day, page_id, sum(c)::BIGINT AS cnt FROM days JOIN added ON on_day <= day GROUP BY ALL)
SELECT day, league, page_id, cnt, (rank() OVER (PARTITION BY day, league ORDER BY cnt) - 1)::BIGINT AS rank
FROM as_of JOIN members_all USING (page_id)"""

RELATED_PAGES_SQL = f"""WITH {_PARSED},
newest AS (
  SELECT * FROM parsed
  QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY fetched_at DESC NULLS LAST, ingested_at DESC, line_id DESC) = 1
),
cites AS (SELECT DISTINCT source, page FROM (SELECT page_id AS source, unnest(targets) AS page FROM newest) WHERE source <> page),
cited AS (SELECT page, count(*) AS n FROM cites GROUP BY page),
common AS (
  SELECT a.page AS page_id, b.page AS related_id, count(*)::BIGINT AS together
  FROM cites a JOIN cites b ON a.source = b.source AND a.page <> b.page GROUP BY ALL HAVING count(*) > 1
),
alike AS (
  SELECT page_id, related_id, together, together / (x.n + y.n - together)::DOUBLE AS similarity
  FROM common JOIN cited x ON x.page = page_id JOIN cited y ON y.page = related_id
)
SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY similarity DESC, together DESC, related_id)::INTEGER AS rank
FROM alike QUALIFY rank <= 10"""

CRAWL_SESSIONS_SQL = f"""WITH {_PARSED},
crawls AS (
  SELECT DISTINCT page_id, fetched_at FROM parsed WHERE ingested_at - fetched_at <= INTERVAL 21 DAYS
),
marked AS (
  SELECT *, coalesce(fetched_at - lag(fetched_at) OVER w > INTERVAL 6 HOURS, true)::INTEGER AS new
  FROM crawls WINDOW w AS (PARTITION BY page_id ORDER BY fetched_at)
),
grouped AS (SELECT *, sum(new) OVER (PARTITION BY page_id ORDER BY fetched_at) AS session FROM marked)
SELECT page_id, min(fetched_at) AS session_start, max(fetched_at) AS session_end, count(*)::BIGINT AS crawls
FROM grouped GROUP BY page_id, session"""
