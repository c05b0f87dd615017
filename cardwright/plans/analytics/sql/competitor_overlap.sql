WITH customers AS (
    SELECT company_id, user_id, count(*) OVER (PARTITION BY company_id) AS size
    FROM payments p JOIN companies c ON c.id = p.company_id
    WHERE declined = 0 AND user_id IS NOT NULL
    GROUP BY company_id, user_id
), pairs AS (
    SELECT a.company_id, b.company_id AS competitor_id, count(*) AS shared_users,
           count(*) / (a.size + b.size - count(*)) AS overlap
    FROM customers a JOIN customers b ON a.user_id = b.user_id AND a.company_id != b.company_id
    GROUP BY a.company_id, b.company_id, a.size, b.size
    HAVING count(*) >= 2
)
SELECT company_id, competitor_id,
       (row_number() OVER (PARTITION BY company_id ORDER BY overlap DESC, competitor_id))::INTEGER AS competitor_rank,
       shared_users, overlap
FROM pairs
QUALIFY competitor_rank <= 5
