"""DuckDB SQL stating what the title jobs return, over views named after the input tables.

Used by the tests as an independent statement of each result. DuckDB's
``lower`` maps neither the capital dotted I to ``i`` plus a combining dot nor a
word-final capital sigma to the final form, so the token expression spells
those two mappings out.
"""

# The standard delimiters as a regular-expression character class.
_CLASS = r"[ \t,;.?!\-:@\[\](){}_*/]"

_LOWER = (
    "lower(regexp_replace(replace({x}, 'İ', 'i' || chr(775)), "
    r"'(\p{{L}}\p{{M}}*)Σ(\P{{L}}|$)', '\1ς\2', 'g'))"
)

# One row per token: line_id, published_at, pos, word (before stop-word removal).
_TOKENS = f"""
split_lines AS (
  SELECT line_id, published_at, ingested_at, line,
         CASE WHEN line <> '' AND regexp_replace(line, '{_CLASS}+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split_regex(regexp_replace(line, '{_CLASS}+$', ''), '{_CLASS}') END AS pieces
  FROM title_lines WHERE line IS NOT NULL
),
tokens AS (
  SELECT line_id, published_at, ingested_at, pos - 1 AS pos, {_LOWER.format(x='pieces[pos]')} AS word
  FROM (SELECT *, generate_subscripts(pieces, 1) AS pos FROM split_lines)
),
stops AS (SELECT DISTINCT word FROM stopwords WHERE word IS NOT NULL AND word <> ''),
kept AS (SELECT * FROM tokens WHERE word NOT IN (SELECT word FROM stops)),
kept_words AS (SELECT * FROM kept WHERE word <> ''),
counts AS (SELECT word, count(*)::BIGINT AS cnt FROM kept_words GROUP BY word)
"""

TITLE_WORD_COUNT_SQL = f"""WITH {_TOKENS}
SELECT word, count(*)::BIGINT AS cnt FROM kept GROUP BY word"""

TOP_TITLE_WORDS_SQL = f"""WITH {_TOKENS}
SELECT word, cnt FROM (SELECT * FROM counts ORDER BY cnt DESC, encode(word) DESC LIMIT 10)
ORDER BY cnt, encode(word)"""

TOP_TITLE_WORDS_COMPAT_SQL = f"""WITH {_TOKENS}
SELECT word, cnt FROM (
  SELECT * FROM counts
  ORDER BY cnt DESC,
           CASE WHEN cnt < 128 THEN encode(word) END DESC NULLS LAST,
           CASE WHEN cnt >= 128 THEN encode(word) END ASC NULLS LAST
  LIMIT 10)
ORDER BY cnt, encode(word)"""

_STATS = """
SELECT stat, value FROM (
  SELECT 0 AS o, 'Mean' AS stat, m AS value FROM s UNION ALL
  SELECT 1, 'Sum', sm FROM s UNION ALL
  SELECT 2, 'Min', mn FROM s UNION ALL
  SELECT 3, 'Max', mx FROM s UNION ALL
  SELECT 4, 'Var', v FROM s) ORDER BY o"""

_STATS_OVER = """
a AS (SELECT count(*) AS k, sum(cnt)::HUGEINT AS sm, min(cnt) AS mn, max(cnt) AS mx FROM src),
m AS (SELECT *, CASE WHEN k > 0 THEN sm // k END AS m FROM a),
s AS (SELECT m::BIGINT AS m, sm::BIGINT AS sm, mn::BIGINT AS mn, mx::BIGINT AS mx,
             (SELECT (sum((cnt - m.m)::HUGEINT * (cnt - m.m)) // m.k)::BIGINT FROM src) AS v FROM m)
"""

TOP_TITLE_WORD_STATS_SQL = f"""WITH {_TOKENS},
src AS (SELECT * FROM counts ORDER BY cnt DESC, encode(word) DESC LIMIT 10),
{_STATS_OVER}
{_STATS}"""

WORD_FREQUENCY_STATS_SQL = f"""WITH {_TOKENS},
src AS (SELECT * FROM counts),
{_STATS_OVER}
{_STATS}"""

TITLE_WORD_COUNT_DISTINCT_LINES_SQL = f"""WITH {_TOKENS.replace("FROM title_lines WHERE", "FROM (SELECT DISTINCT ON (line_id) * FROM title_lines) WHERE")}
SELECT word, count(*)::BIGINT AS cnt FROM kept GROUP BY word"""

STOPWORD_LIST_LOAD_SQL = """SELECT DISTINCT word FROM stopwords WHERE word IS NOT NULL AND word <> ''"""

TOKENIZE_TITLES_SQL = f"""WITH {_TOKENS}
SELECT line_id, pos::INTEGER AS pos, word FROM tokens"""

TITLE_TOKENS_WITHOUT_STOPWORDS_SQL = f"""WITH {_TOKENS}
SELECT line_id, pos::INTEGER AS pos, word FROM kept"""

STOPWORD_HIT_COUNTS_SQL = f"""WITH {_TOKENS}
SELECT s.word, count(t.word)::BIGINT AS removed
FROM stops s LEFT JOIN tokens t ON t.word = s.word GROUP BY s.word"""

DISTINCT_WORD_TOTALS_SQL = f"""WITH {_TOKENS}
SELECT count(*)::BIGINT AS words, coalesce(sum(cnt), 0)::BIGINT AS occurrences FROM counts"""

WORD_FREQUENCY_HISTOGRAM_SQL = f"""WITH {_TOKENS}
SELECT cnt, count(*)::BIGINT AS words FROM counts GROUP BY cnt"""

TITLE_WORD_LINE_FREQUENCY_SQL = f"""WITH {_TOKENS}
SELECT word, count(DISTINCT line_id)::BIGINT AS lines, count(*)::BIGINT AS cnt
FROM kept_words GROUP BY word"""

TOP_TITLE_WORDS_PER_DAY_SQL = f"""WITH {_TOKENS},
per_day AS (SELECT CAST(published_at AS DATE) AS day, word, count(*)::BIGINT AS cnt
            FROM kept_words WHERE published_at IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY cnt DESC, encode(word) DESC)::INTEGER AS rank
           FROM per_day)
SELECT day, word, cnt, rank FROM ranked WHERE rank <= 10"""

STOPWORD_CANDIDATES_SQL = f"""WITH lines AS (SELECT DISTINCT ON (line_id) line_id, line FROM title_lines WHERE line IS NOT NULL),
n AS (SELECT count(*) AS n FROM lines),
pieces AS (
  SELECT line_id, CASE WHEN line <> '' AND regexp_replace(line, '{_CLASS}+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split_regex(regexp_replace(line, '{_CLASS}+$', ''), '{_CLASS}') END AS p FROM lines),
words AS (SELECT DISTINCT line_id, {_LOWER.format(x='w')} AS word FROM (SELECT line_id, unnest(p) AS w FROM pieces)),
per AS (SELECT word, count(*)::BIGINT AS lines FROM words WHERE word <> '' GROUP BY word)
SELECT word, lines, (lines / n.n)::DOUBLE AS share FROM per, n WHERE lines >= 0.01 * n.n"""

TITLE_LINES_VALIDATE_SQL = f"""WITH a AS (SELECT
  count(*) FILTER (WHERE line IS NULL) AS null_line,
  count(*) FILTER (WHERE line = '') AS empty_line,
  count(*) FILTER (WHERE line <> '' AND regexp_full_match(line, '{_CLASS}+')) AS no_words,
  count(*) FILTER (WHERE contains(line, chr(13))) AS has_cr,
  count(*) FILTER (WHERE starts_with(line, ' ') OR ends_with(line, ' ')) AS edge_space,
  count(*) FILTER (WHERE length(line) > 1000) AS long_line,
  count(*) - count(DISTINCT line_id) AS redelivered FROM title_lines)
SELECT 'null_line' AS issue, null_line::BIGINT AS rows FROM a UNION ALL
SELECT 'empty_line', empty_line FROM a UNION ALL SELECT 'no_words', no_words FROM a UNION ALL
SELECT 'has_cr', has_cr FROM a UNION ALL SELECT 'edge_space', edge_space FROM a UNION ALL
SELECT 'long_line', long_line FROM a UNION ALL SELECT 'redelivered', redelivered FROM a"""

_ON_TIME = "published_at IS NOT NULL AND ingested_at - published_at <= INTERVAL 21 DAY"

WINDOWED_WORD_COUNT_HOURLY_SQL = f"""WITH {_TOKENS}
SELECT date_trunc('hour', published_at) AS window_start, word, count(*)::BIGINT AS cnt
FROM kept_words WHERE {_ON_TIME} GROUP BY 1, 2"""

SLIDING_TRENDING_WORDS_SQL = f"""WITH {_TOKENS},
w AS (SELECT date_trunc('hour', published_at) - to_hours(k) AS window_start, word
      FROM kept_words, range(0, 24) r(k) WHERE {_ON_TIME}),
c AS (SELECT window_start, word, count(*)::BIGINT AS cnt FROM w GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, encode(word) DESC)::INTEGER AS rank FROM c)
SELECT window_start, word, cnt, rank FROM r WHERE rank <= 5"""

LATE_ARRIVAL_REPORT_SQL = """WITH d AS (
  SELECT 'title_lines' AS source, published_at AS ev, ingested_at FROM title_lines WHERE published_at IS NOT NULL
  UNION ALL
  SELECT 'link_lines', fetched_at, ingested_at FROM link_lines WHERE fetched_at IS NOT NULL)
SELECT source, CAST(ev AS DATE) AS day, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE ingested_at - ev > INTERVAL 1 HOUR)::BIGINT AS late_rows,
       floor(max(epoch_us(ingested_at) - epoch_us(ev)) / 1000000)::BIGINT AS max_delay_s
FROM d GROUP BY 1, 2"""

TITLE_PHRASES_SQL = f"""WITH {_TOKENS},
words AS (
  SELECT DISTINCT line_id, pos, word, row_number() OVER (PARTITION BY line_id ORDER BY pos) AS place
  FROM (SELECT DISTINCT line_id, pos, word FROM tokens WHERE word <> '')
),
neighbours AS (
  SELECT a.word AS first, b.word AS second FROM words a JOIN words b ON a.line_id = b.line_id AND b.place = a.place + 1
  WHERE a.word NOT IN (SELECT word FROM stops) AND b.word NOT IN (SELECT word FROM stops)
),
phrases AS (SELECT first, second, count(*)::BIGINT AS cnt FROM neighbours GROUP BY ALL),
chance AS (
  SELECT *, sum(cnt) OVER () AS t, sum(cnt) OVER (PARTITION BY first) AS a, sum(cnt) OVER (PARTITION BY second) AS b FROM phrases
)
SELECT first, second, cnt, (cnt * t)::DOUBLE / (a * b)::DOUBLE AS lift FROM chance WHERE cnt >= 3 AND cnt * t > a * b"""

TITLE_WORD_COUNT_ROLLUP_SQL = f"""WITH {_TOKENS}
SELECT 'hour' AS level, date_trunc('hour', published_at) AS period_start, word, count(*)::BIGINT AS cnt
FROM kept_words WHERE published_at IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'day', date_trunc('day', published_at)::TIMESTAMP, word, count(*) FROM kept_words WHERE published_at IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'month', date_trunc('month', published_at)::TIMESTAMP, word, count(*) FROM kept_words WHERE published_at IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'total', NULL, word, count(*) FROM kept_words WHERE published_at IS NOT NULL GROUP BY ALL"""

TITLE_SEARCH_SQL = f"""WITH all_titles AS (
  SELECT title_id, line, FALSE AS asked FROM catalog_titles UNION ALL SELECT title_id, line, TRUE FROM catalog_titles_heldout
),
pieces AS (SELECT title_id, asked, unnest(string_split_regex(line, '{_CLASS}')) AS piece FROM all_titles WHERE line IS NOT NULL),
words AS (
  SELECT title_id, asked, {_LOWER.format(x='piece')} AS word FROM pieces
  WHERE piece <> '' AND {_LOWER.format(x='piece')} NOT IN (SELECT word FROM stopwords WHERE word IS NOT NULL)
),
times AS (SELECT title_id, word, count(*) AS f FROM words WHERE NOT asked GROUP BY ALL),
sizes AS (SELECT title_id, sum(f) AS l FROM times GROUP BY ALL),
whole AS (SELECT count(*) AS n, avg(l) AS mean FROM sizes),
holders AS (SELECT word, count(*) AS d FROM times GROUP BY ALL),
scores AS (
  SELECT q.title_id AS search_id, t.title_id,
         round(sum(ln(1 + (n - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * l / mean))), 6) AS score
  FROM (SELECT DISTINCT title_id, word FROM words WHERE asked) q
  JOIN times t USING (word) JOIN holders USING (word) JOIN sizes s ON s.title_id = t.title_id CROSS JOIN whole GROUP BY ALL
)
SELECT search_id, title_id, score, row_number() OVER (PARTITION BY search_id ORDER BY score DESC, title_id)::INT AS rank
FROM scores QUALIFY rank <= 10"""
