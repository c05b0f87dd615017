SELECT paid_at::DATE AS date, count(*) AS payment_count, sum(amount)::DOUBLE AS total_sales
FROM payments
WHERE declined = 0
GROUP BY ALL
