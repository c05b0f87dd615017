WITH split AS (
    SELECT line_no, list_transform(string_split(raw_line, ','), lambda field: nullif(field, '')) AS f FROM payment_lines
), checked AS (
    SELECT line_no, CASE WHEN len(f) = 9
        AND (f[4] IS NULL OR regexp_full_match(f[4], '-?[0-9]+') AND try_cast(f[4] AS BIGINT) IS NOT NULL)
        AND (f[5] IS NULL OR regexp_full_match(f[5], '-?[0-9]+(\.[0-9]+)?') AND isfinite(try_cast(f[5] AS DOUBLE)))
        AND (f[6] IS NULL OR regexp_full_match(f[6], '-?[0-9]+(\.[0-9]+)?') AND isfinite(try_cast(f[6] AS DOUBLE)))
        AND (f[7] IS NULL OR f[7] >= '0001' AND length(f[7]) = 19 AND try_cast(f[7] AS TIMESTAMP)::VARCHAR = f[7])
        AND (f[8] IS NULL OR regexp_full_match(f[8], '-?0*[0-9]{1,8}(\.[0-9]{1,2})?'))
        AND (f[9] IS NULL OR regexp_full_match(f[9], '-?[0-9]+') AND try_cast(f[9] AS TINYINT) IS NOT NULL)
        THEN f END AS f
    FROM split
), judged AS (
    SELECT *, CASE WHEN f IS NULL THEN 'malformed'
                   WHEN f[1] IS NULL THEN 'missing_id'
                   WHEN f[3] IS NOT NULL AND f[3] NOT IN (SELECT id FROM companies) THEN 'unknown_company' END AS fault
    FROM checked
)
SELECT line_no,
       coalesce(fault, if(line_no > min(line_no) OVER (PARTITION BY f[1], fault), 'duplicate', 'loaded')) AS status,
       f[1] AS id, f[2] AS credit_card_id, f[3] AS company_id, f[4]::BIGINT AS user_id, f[5]::DOUBLE AS lat,
       f[6]::DOUBLE AS longitude, f[7]::TIMESTAMP AS paid_at, f[8]::DECIMAL(10, 2)::DOUBLE AS amount,
       f[9]::TINYINT AS declined
FROM judged
