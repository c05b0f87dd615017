WITH days AS (
    SELECT company_id, paid_at::DATE AS date, sum(amount) AS total
    FROM payments
    WHERE declined = 0 AND company_id IS NOT NULL AND amount IS NOT NULL AND paid_at IS NOT NULL
    GROUP BY ALL
)
SELECT company_id, date, total::DOUBLE AS day_total,
       (sum(total) OVER (company RANGE INTERVAL 29 DAYS PRECEDING))::DOUBLE AS total_30d,
       (sum(total) OVER company)::DOUBLE AS running_total,
       (date - lag(date) OVER company)::INTEGER AS days_since_previous
FROM days
WINDOW company AS (PARTITION BY company_id ORDER BY date)
