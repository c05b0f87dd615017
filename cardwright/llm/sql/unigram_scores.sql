-- Each document's tokens and its score under smoothed unigram counts. The neural score is not stated here.
WITH checksummed AS (
    -- CRC-32 of the id as text, bit by bit.
    SELECT *, xor(4294967295, list_reduce(
        [(ascii((doc_id::VARCHAR)[bit // 8 + 1]) >> (bit % 8)) & 1 FOR bit IN range(8 * length(doc_id::VARCHAR))],
        lambda crc, bit: xor(crc >> 1, 3988292384 * (xor(crc, bit) & 1)), 4294967295)) AS crc
    FROM documents
),
split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(crc % 10 = 0, false) AS held_out,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x20\x09-\x0D]+') AS words
    FROM checksummed
),
tokens AS (
    SELECT row_no, doc_id, held_out, unnest(list_append(words, '')) AS token FROM split
),
counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
),
totals AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS train_tokens, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, train_tokens,
       fsum(log10((coalesce(c, 0) + 0.1::DOUBLE) / (train_tokens + 0.1::DOUBLE * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY row_no, doc_id, held_out, train_tokens
