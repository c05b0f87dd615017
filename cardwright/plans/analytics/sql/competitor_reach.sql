WITH RECURSIVE regulars AS (
    SELECT company_id, user_id
    FROM payments p JOIN companies c ON c.id = p.company_id
    WHERE declined = 0 AND user_id IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 2
), reached (company_id, hops) USING KEY (company_id) AS (
    SELECT id, 0 FROM companies WHERE company_name = 'Non Institute'
    UNION ALL
    SELECT DISTINCT b.company_id, hops + 1
    FROM reached
    JOIN regulars a USING (company_id)
    JOIN regulars b USING (user_id)
    WHERE b.company_id NOT IN (SELECT company_id FROM recurring.reached)
)
SELECT c.id AS company_id, hops FROM companies c LEFT JOIN reached r ON r.company_id = c.id
