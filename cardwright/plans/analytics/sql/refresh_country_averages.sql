-- The mean is taken in integers; adding 0.0005005 rounds it to 6 decimals and then to 3.
WITH p AS (
    SELECT * FROM (SELECT * FROM payments UNION ALL BY NAME SELECT * FROM payment_feed WHERE id IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq_no DESC NULLS LAST) = 1
), c AS (
    SELECT * FROM (SELECT * FROM companies UNION ALL BY NAME SELECT * FROM company_feed)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq_no DESC NULLS LAST) = 1
)
SELECT country, count(*) AS payment_count, sum(amount)::DOUBLE AS total_amount,
       sign(sum(amount)) * (((abs(sum(amount)) * 10000000)::HUGEINT // nullif(count(amount), 0) + 5005) // 10000) / 1000
           AS average
FROM p JOIN c ON c.id = p.company_id
WHERE NOT EXISTS (SELECT 1 FROM removal_requests WHERE target_table = 'payments' AND row_id = p.id)
GROUP BY country
