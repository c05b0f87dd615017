-- The base counts and the base verdict of each document. The learned verdict is not stated here.
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
placed AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
),
runs AS (
    SELECT row_no, place, word || ' ' || lead(word) OVER along || ' ' || lead(word, 2) OVER along AS run
    FROM placed
    WINDOW along AS (PARTITION BY row_no ORDER BY place)
),
repeated AS (
    SELECT row_no, place FROM runs QUALIFY count(run) OVER (PARTITION BY row_no, run) > 1
),
covered AS (
    SELECT row_no, count(DISTINCT place + step) AS n FROM repeated, range(3) AS steps(step) GROUP BY row_no
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (row_no)
