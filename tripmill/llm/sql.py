"""DuckDB reference SQL for the repeated-passage query, run against a view named after the source table.

The other corpus queries are tested against brute-force implementations, round trips or held-out labels.
"""

from tripmill.llm.corpus import WORD_PATTERN

WORDS_OUTSIDE_REPEATS = f"""
WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}') AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) AS run
    FROM placed
),
judged AS (SELECT doc_id, word, place, len(run) = 35 AND count(*) OVER (PARTITION BY run) > 1 AS repeats FROM windows),
kept AS (FROM judged QUALIFY NOT bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING))
SELECT doc_id, n_words, n_words - count(word) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place), '')) AS kept_sha256
FROM (SELECT doc_id, len(words) AS n_words FROM split) LEFT JOIN kept USING (doc_id)
GROUP BY doc_id, n_words
"""
