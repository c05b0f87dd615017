SELECT company_id, count(*) AS payment_count, count(amount) AS amount_count FROM payments GROUP BY ALL
