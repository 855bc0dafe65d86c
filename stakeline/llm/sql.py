"""Brute-force DuckDB SQL reference implementations of three queries, used by the tests."""

_LOWERED_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_ONE_ROW_PER_WORD = (
    "len(words) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS start"
)
_NGRAM_WINDOW_FRAME = "ORDER BY start ROWS BETWEEN CURRENT ROW AND n - 1 FOLLOWING"

NEAR_DUPLICATES = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all({_LOWERED_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER onward AS shingle
    FROM (SELECT doc_id, {_ONE_ROW_PER_WORD} FROM worded)
    WINDOW onward AS (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY start = 1 OR start + 3 <= size
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
), links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.n + b.n - common)
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reachable USING (doc_id) GROUP BY doc_id, n
"""

_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWERED_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (
    SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item, {_ALPHANUMERIC_WORDS} AS words, least(len(words), 10) AS n
    FROM benchmark WHERE n > 0
), item_windows AS (
    SELECT item, string_agg(word, ' ') OVER (PARTITION BY item {_NGRAM_WINDOW_FRAME}) AS run
    FROM (SELECT item, n, {_ONE_ROW_PER_WORD} FROM items)
    QUALIFY start + n - 1 <= size
), doc_windows AS (
    SELECT doc_id, n, start,
        string_agg(word, ' ') OVER (PARTITION BY doc_id, n {_NGRAM_WINDOW_FRAME}) AS run
    FROM (SELECT doc_id, {_ONE_ROW_PER_WORD} FROM docs)
    JOIN (SELECT DISTINCT n FROM items) ON n <= size
    QUALIFY start + n - 1 <= size
), hits AS (
    SELECT doc_id, item, unnest(range(start, start + n)) AS word
    FROM doc_windows JOIN item_windows USING (run)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""

REPETITION_VERDICTS = rf"""
WITH docs AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), grams AS (
    SELECT doc_id, n, start,
        string_agg(word, ' ') OVER (PARTITION BY doc_id, n {_NGRAM_WINDOW_FRAME}) AS gram
    FROM (SELECT doc_id, {_ONE_ROW_PER_WORD} FROM docs)
    JOIN (SELECT unnest([3, 5, 6, 7, 8, 9, 10]) AS n) ON n <= size
    QUALIFY start + n - 1 <= size
), repeated AS (
    SELECT * FROM grams
    WINDOW alike AS (PARTITION BY doc_id, gram)
    QUALIFY count(*) OVER alike > 1 AND (n = 3 OR start > min(start) OVER alike)
), inside AS (
    SELECT DISTINCT doc_id, n, unnest(range(start, start + n)),
        length(unnest(string_split(gram, ' '))) AS chars
    FROM repeated
), coverage AS (
    SELECT doc_id, count(*) FILTER (n = 3) AS repeat_words,
        sum(chars) FILTER (n = 5) AS c5, sum(chars) FILTER (n = 6) AS c6,
        sum(chars) FILTER (n = 7) AS c7, sum(chars) FILTER (n = 8) AS c8,
        sum(chars) FILTER (n = 9) AS c9, sum(chars) FILTER (n = 10) AS c10
    FROM inside GROUP BY doc_id
), lines AS (
    SELECT doc_id, length(line) AS chars, count(*) AS copies
    FROM (SELECT doc_id, unnest(string_split(body, chr(10))) AS line FROM docs)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY doc_id, line
), line_counts AS (
    SELECT doc_id, sum(copies - 1) AS dup_lines, sum(copies - 1) / sum(copies) AS line_share,
        sum((copies - 1) * chars) / sum(copies * chars) AS char_share
    FROM lines GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        coalesce(dup_lines, 0)::BIGINT AS n_dup_lines, coalesce(repeat_words, 0) AS n_repeat_words,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
        coalesce(line_share, 0) AS dup_line_share, coalesce(char_share, 0) AS dup_line_char_share,
        coalesce(c5 / word_chars, 0) AS dup_5gram_char_share,
        coalesce(c6 / word_chars, 0) AS dup_6gram_char_share,
        coalesce(c7 / word_chars, 0) AS dup_7gram_char_share,
        coalesce(c8 / word_chars, 0) AS dup_8gram_char_share,
        coalesce(c9 / word_chars, 0) AS dup_9gram_char_share,
        coalesce(c10 / word_chars, 0) AS dup_10gram_char_share,
        concat_ws(',',
            CASE WHEN dup_line_share > 0.30 THEN 'dup_line_share' END,
            CASE WHEN dup_line_char_share > 0.20 THEN 'dup_line_char_share' END,
            CASE WHEN dup_5gram_char_share > 0.15 THEN 'dup_5gram_char_share' END,
            CASE WHEN dup_6gram_char_share > 0.14 THEN 'dup_6gram_char_share' END,
            CASE WHEN dup_7gram_char_share > 0.13 THEN 'dup_7gram_char_share' END,
            CASE WHEN dup_8gram_char_share > 0.12 THEN 'dup_8gram_char_share' END,
            CASE WHEN dup_9gram_char_share > 0.11 THEN 'dup_9gram_char_share' END,
            CASE WHEN dup_10gram_char_share > 0.10 THEN 'dup_10gram_char_share' END
        ) AS failed_rules
    FROM docs LEFT JOIN coverage USING (doc_id) LEFT JOIN line_counts USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT base_failed AND failed_rules = '' AS kept, failed_rules, COLUMNS('^dup_')
FROM measured
"""
