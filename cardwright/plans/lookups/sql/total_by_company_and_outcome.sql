SELECT company_name, declined, count(*) AS payment_count, sum(amount)::DOUBLE AS total_amount
FROM payments p JOIN companies c ON c.id = p.company_id
GROUP BY company_id, company_name, declined
