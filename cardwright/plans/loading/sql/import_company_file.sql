WITH parsed AS (
    SELECT line_no, raw_line, '("(?:[^"]|"")*"|[^",]*)' AS field,
           concat_ws(',', field, field, field, field, field) AS pattern,
           CASE WHEN raw_line = 'id,company_name,phone,country,website' THEN 'header'
                WHEN raw_line IS NULL OR NOT regexp_full_match(raw_line, pattern) THEN 'malformed' END AS fault,
           CASE WHEN fault IS NULL THEN list_transform(
               regexp_extract_all(raw_line || ',', field || ',', 1),
               lambda f: nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), '')) END AS f
    FROM company_lines
)
SELECT line_no,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN f[1] IS NULL THEN 'missing_id'
            WHEN line_no > min(line_no) OVER (PARTITION BY f[1]) THEN 'duplicate'
            ELSE 'loaded' END AS status,
       f[1] AS id, f[2] AS company_name, f[3] AS phone, f[4] AS country, f[5] AS website
FROM parsed
