WITH positive AS (
    SELECT * FROM payments WHERE company_id IS NOT NULL AND amount > 0
), quartiles AS (
    SELECT company_id, list(amount ORDER BY amount)[(count(*) + 3) // 4] AS q1,
           list(amount ORDER BY amount)[(3 * count(*) + 3) // 4] AS q3
    FROM positive
    GROUP BY company_id
    HAVING count(*) >= 20
)
SELECT id, company_id, amount::DOUBLE AS amount, q1::DOUBLE AS q1, q3::DOUBLE AS q3
FROM positive p JOIN quartiles q USING (company_id)
WHERE p.amount > q.q3 + 3 * (q.q3 - q.q1)
