SELECT paid_at::DATE AS date, sum(amount)::DOUBLE AS total_sales FROM payments GROUP BY ALL
