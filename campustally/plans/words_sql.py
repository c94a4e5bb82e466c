"""Word statistics in DuckDB SQL."""

from campustally.records.records_sql import explode_words_sql

WORD_OCCURRENCES = (
    f"SELECT line_id, word_pos, word FROM {explode_words_sql('text_lines')}"
)

WORD_COUNTS = (
    f"SELECT word, count(*) AS n FROM {explode_words_sql('text_lines')} GROUP BY word"
)

DOCUMENT_WORD_COUNTS = rf"""
WITH document_lines AS (
    SELECT unnest(string_split_regex(body, '\r\n|\r|\n')) AS line
    FROM (SELECT regexp_replace(text, '(\r\n|\r|\n)$', '') AS body FROM documents WHERE text <> '')
)
SELECT word, count(*) AS n FROM {explode_words_sql("document_lines")} GROUP BY word
"""

TOP_WORDS_PER_FILE = f"""
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY n DESC, word)::INT AS rank,
    word, n
FROM (SELECT file_name, word, count(*) AS n FROM {explode_words_sql("text_lines")} GROUP BY ALL)
QUALIFY rank <= 3
"""

WORD_FREQUENCY_RANKS = f"""
SELECT word, n, row_number() OVER by_count AS rank,
    sum(n) OVER by_count / sum(n) OVER () AS coverage
FROM ({WORD_COUNTS})
WINDOW by_count AS (ORDER BY n DESC, word)
"""
