"""DuckDB SQL versions of the word queries."""

from outskirts.queries.common_sql import WORDS, with_neighbors

_N_TOKENS = "coalesce(sum(len(string_split(text, ' '))), 0)::BIGINT"

DOCUMENT_COUNT = "SELECT count(*) AS n_documents FROM corpus_lines"

TOKENS = """
SELECT doc_id, generate_subscripts(pieces, 1) AS token_no, unnest(pieces) AS word
FROM (SELECT doc_id, string_split(text, ' ') AS pieces FROM corpus_lines)"""

TERM_COUNTS = f"SELECT doc_id, word, count(*) AS n FROM {WORDS} GROUP BY ALL"

WORD_COUNT = f"SELECT word, count(*) AS n FROM {WORDS} GROUP BY word"

DISTINCT_WORDS = f"SELECT count(DISTINCT word) AS n_words FROM {WORDS}"

AVERAGE_WORD_LENGTH = f"SELECT avg(length(word)) AS avg_word_length FROM ({WORD_COUNT})"

WORD_LENGTH_DISTRIBUTION = f"""
SELECT length(word) AS word_length, count(DISTINCT word) AS n_words, count(*) AS n_tokens
FROM {WORDS} GROUP BY ALL"""

TOP_WORDS_BY_SOURCE = f"""
SELECT source, row_number() OVER (PARTITION BY source ORDER BY n DESC, word) AS place, word, n, n_documents
FROM (SELECT source, word, count(*) AS n, count(DISTINCT doc_id) AS n_documents FROM {WORDS} GROUP BY ALL)
QUALIFY place <= 20"""

VOCABULARY_BY_SOURCE = f"""
WITH sizes AS (SELECT source, count(*) AS n_documents, {_N_TOKENS} AS n_tokens FROM corpus_lines GROUP BY ALL),
used AS (SELECT *, count(*) OVER (PARTITION BY word) AS users FROM (SELECT DISTINCT source, word FROM {WORDS}))
SELECT sizes.source, n_documents, n_tokens, count(word) AS n_words, count(*) FILTER (users = 1) AS n_own_words,
       avg(length(word)) AS avg_word_length
FROM sizes LEFT JOIN used ON used.source IS NOT DISTINCT FROM sizes.source GROUP BY ALL"""

VOCABULARY_GROWTH = f"""
WITH days AS (
    SELECT arrival_time::DATE AS arrival_day, count(*) AS n_documents, {_N_TOKENS} AS n_tokens
    FROM corpus_lines GROUP BY ALL),
debuts AS (SELECT min(arrival_time)::DATE AS first_day FROM {WORDS} GROUP BY word)
SELECT days.*, count(*) FILTER (first_day = arrival_day) AS new_words, count(first_day) AS total_words
FROM days LEFT JOIN debuts ON first_day <= arrival_day GROUP BY ALL"""

TERM_WEIGHTS = f"""
SELECT *, n * ln((SELECT count(text) FROM corpus_lines) / n_documents) AS weight
FROM (SELECT *, count(*) OVER (PARTITION BY word) AS n_documents FROM ({TERM_COUNTS}))"""

_SHAPES = f"(SELECT doc_id, count(*) AS x, count(DISTINCT word) AS y FROM {WORDS} GROUP BY doc_id)"

DOCUMENT_SHAPE_OUTLIERS = f"""
SELECT doc_id, x AS n_tokens, y AS n_words, neighbors FROM {with_neighbors(_SHAPES, "5")} WHERE neighbors < 10"""

WORD_BURSTS = f"""
WITH days AS (
    SELECT arrival_time::DATE AS arrival_day, count(text)::HUGEINT AS t, (SELECT count(text) FROM corpus_lines) - t AS u
    FROM corpus_lines GROUP BY 1),
daily AS (SELECT arrival_time::DATE AS arrival_day, word, count(DISTINCT doc_id) AS n FROM {WORDS} GROUP BY ALL),
overall AS (SELECT word, count(DISTINCT doc_id) AS n_all FROM {WORDS} GROUP BY ALL)
SELECT arrival_day, word, n AS n_documents, n_all - n AS n_other, (n_other * t)::DOUBLE / u AS expected
FROM daily JOIN overall USING (word) JOIN days USING (arrival_day)
WHERE u > 0 AND n >= 5 AND n * u >= 5 * n_other * t"""

WORD_COLLOCATIONS = f"""
WITH tokens AS ({TOKENS}),
pairs AS (
    SELECT a.word AS first_word, b.word AS second_word, count(*) AS n, count(DISTINCT a.doc_id) AS n_documents
    FROM tokens a JOIN tokens b ON a.doc_id = b.doc_id AND a.token_no + 1 = b.token_no GROUP BY ALL),
weighed AS (
    SELECT *, n * sum(n) OVER () AS observed,
           sum(n) OVER (PARTITION BY first_word) * sum(n) OVER (PARTITION BY second_word) AS predicted
    FROM pairs)
SELECT first_word, second_word, n, n_documents, observed::DOUBLE / predicted::DOUBLE AS lift
FROM weighed WHERE n_documents >= 5 AND observed >= 2 * predicted"""
