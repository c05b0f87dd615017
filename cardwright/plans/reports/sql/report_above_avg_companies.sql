WITH bar AS (
    SELECT sign(sum(amount)) * (((abs(sum(amount)) * 10000000)::HUGEINT // nullif(count(amount), 0) + 5) // 10)
               AS millionths
    FROM payments
)
SELECT c.*
FROM payments p JOIN companies c ON c.id = p.company_id
GROUP BY ALL
HAVING max(amount)::DECIMAL(38, 2) * 1000000 > (SELECT millionths FROM bar)
