-- The measures and verdict of each document under the default quality rules, stated for DuckDB.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, source, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), lines AS (
    SELECT row_no, source, digest, line,
        regexp_replace(trim(regexp_replace(lower(line), '[\x20\x09-\x0D]+', ' ', 'g'), ' '),
            '[0-9]+', '0', 'g') AS normalized
    FROM (
        SELECT row_no, source, md5(text) AS digest, unnest(string_split(text, chr(10))) AS line
        FROM texts
    )
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
), hosts AS (
    SELECT source, count(DISTINCT text) AS documents FROM texts GROUP BY source
), boilerplate AS (
    SELECT l.source, l.normalized
    FROM lines l JOIN hosts h ON l.source IS NOT DISTINCT FROM h.source
    GROUP BY l.source, l.normalized, h.documents
    HAVING count(DISTINCT l.digest) > 3 AND 100 * count(DISTINCT l.digest) > h.documents
), line_counts AS (
    SELECT row_no, count(*) - count(DISTINCT line) AS n_dup_lines,
        count(b.normalized) AS n_removed_lines,
        sum(length(line)) FILTER (b.normalized IS NOT NULL) AS removed_chars
    FROM lines l
    LEFT JOIN boilerplate b
        ON l.source IS NOT DISTINCT FROM b.source AND l.normalized = b.normalized
    GROUP BY row_no
), windows AS (
    SELECT row_no, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS words
    FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW w AS (PARTITION BY row_no ORDER BY place)
), repeated AS (
    SELECT row_no, place FROM windows WHERE words IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY row_no, words) > 1
), repeat_counts AS (
    SELECT row_no, count(DISTINCT covered) AS n_repeat_words
    FROM (SELECT row_no, unnest([place, place + 1, place + 2]) AS covered FROM repeated)
    GROUP BY row_no
), measured AS (
    SELECT doc_id, length(text) AS n_chars, len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        coalesce(n_dup_lines, 0) AS n_dup_lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words,
        coalesce(n_removed_lines, 0) AS n_removed_lines,
        coalesce(removed_chars, 0)::BIGINT AS removed_chars
    FROM texts LEFT JOIN line_counts USING (row_no) LEFT JOIN repeat_counts USING (row_no)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND 100 * removed_chars <= 50 * n_chars AS kept,
    n_removed_lines, removed_chars
FROM measured
