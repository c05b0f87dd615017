-- The mean is taken in integers; adding 0.0005005 rounds it to 6 decimals and then to 3.
WITH staged AS (
    SELECT 'before' AS stage, * FROM payments
    UNION ALL
    SELECT 'after', * FROM payments p
    WHERE NOT EXISTS (SELECT 1 FROM removal_requests WHERE target_table = 'payments' AND row_id = p.id)
)
SELECT stage, company_name, phone AS phone_number, country,
       sign(sum(amount)) * (((abs(sum(amount)) * 10000000)::HUGEINT // nullif(count(amount), 0) + 5005) // 10000) / 1000
           AS average
FROM staged p JOIN companies c ON c.id = p.company_id
WHERE declined = 0
GROUP BY stage, company_id, company_name, phone, country
