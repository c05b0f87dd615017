SELECT date_trunc('month', paid_at)::DATE AS pay_month, count(*) AS row_count, sum(amount)::DOUBLE AS total_amount,
       min(paid_at) AS first_paid_at, max(paid_at) AS last_paid_at
FROM payments
GROUP BY ALL
