"""Reference SQL (DuckDB dialect) for the text queries, used to test them."""

from __future__ import annotations

# Tokens: the same single-space split, with Java's treatment of empty input
# and trailing separators.
_TOKENS = """
SELECT line_id, received_at, unnest(toks) AS token, generate_subscripts(toks, 1) AS position
FROM (
  SELECT line_id, received_at,
    CASE WHEN line_text = '' THEN ['']
         WHEN rtrim(line_text, ' ') = '' THEN []::VARCHAR[]
         ELSE string_split(rtrim(line_text, ' '), ' ') END AS toks
  FROM text_lines)"""

LINE_TOKENS = f"SELECT line_id, position::INTEGER AS position, token FROM ({_TOKENS})"

WINDOWED_WORD_COUNT = f"""
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 5000000) AS window_end,
  token AS word, count(*)::BIGINT AS count
FROM (SELECT *, epoch_us(received_at) - (epoch_us(received_at) % 5000000 + 5000000) % 5000000 AS ws
      FROM ({_TOKENS}))
GROUP BY ws, token"""
