WITH merged AS (
    SELECT id, (SELECT count(*) FROM payments WHERE company_id = c.id) AS payments_before,
           CASE WHEN phone != '' AND trim(company_name, ' ') != ''
                THEN min(id) OVER (PARTITION BY phone, lower(strip_accents(trim(company_name, ' '))))
                ELSE id END AS survivor_id
    FROM companies c
)
SELECT id, survivor_id, payments_before,
       if(id = survivor_id, sum(payments_before) OVER (PARTITION BY survivor_id), 0)::BIGINT AS payments_after
FROM merged
