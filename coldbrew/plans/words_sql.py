"""Expected-result SQL for the word queries, written for DuckDB over ``text_lines``."""

from __future__ import annotations

# Tokens of a line: cut at U+0020, trailing empty pieces dropped; the empty
# line alone gives one empty token, a line of only spaces none.
_TOKENS = """
  SELECT line_id, received_at, CAST(p.pos - 1 AS INTEGER) AS pos, p.token
  FROM (
    SELECT line_id, received_at,
      CASE WHEN value = '' THEN ['']
           WHEN rtrim(value, ' ') = '' THEN CAST([] AS VARCHAR[])
           ELSE string_split(rtrim(value, ' '), ' ') END AS toks
    FROM text_lines
  ), LATERAL (SELECT unnest(generate_series(1, len(toks))) AS pos, unnest(toks) AS token) p
"""

TOKENS_CTE = f"tokens AS ({_TOKENS})"

TOKENIZE_LINES_SQL = f"WITH {TOKENS_CTE} SELECT line_id, pos, token FROM tokens"

WORD_COUNT_ALL_SQL = f"WITH {TOKENS_CTE} SELECT token AS word, count(*) AS count FROM tokens GROUP BY token"

BATCH_WORD_COUNTS_SQL = f"""WITH {TOKENS_CTE}
SELECT date_trunc('second', received_at) AS batch_start, token AS word, count(*) AS count
FROM tokens GROUP BY ALL"""

LINE_MICRO_BATCHES_SQL = f"""WITH {TOKENS_CTE},
lines AS (SELECT date_trunc('second', received_at) AS batch_start, count(*) AS lines
          FROM text_lines GROUP BY ALL),
toks AS (SELECT date_trunc('second', received_at) AS batch_start, count(*) AS tokens
         FROM tokens GROUP BY ALL)
SELECT l.batch_start, l.lines, coalesce(t.tokens, 0) AS tokens
FROM lines l LEFT JOIN toks t ON l.batch_start = t.batch_start"""

TOP_WORDS_PER_BATCH_SQL = f"""WITH {TOKENS_CTE},
counts AS (SELECT date_trunc('second', received_at) AS batch_start, token AS word, count(*) AS count
           FROM tokens GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY batch_start ORDER BY count DESC, word ASC) AS rank
           FROM counts)
SELECT batch_start, CAST(rank AS INTEGER) AS rank, word, count FROM ranked WHERE rank <= 3"""

DISTINCT_WORDS_PER_BATCH_SQL = f"""WITH {TOKENS_CTE}
SELECT date_trunc('second', received_at) AS batch_start, count(*) AS tokens,
       count(DISTINCT token) AS distinct_words
FROM tokens GROUP BY ALL"""
