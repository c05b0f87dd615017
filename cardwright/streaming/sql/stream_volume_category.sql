SELECT company_name, count(*) FILTER (seq_no IS NULL) AS stored_num, count(DISTINCT p.id) AS transactions_num,
       if(transactions_num > 400, 'More than 400', 'Less than 400') AS transaction_category,
       transactions_num > 400 AND stored_num <= 400 AS crossed
FROM (SELECT * FROM payments UNION ALL BY NAME SELECT * FROM payment_feed WHERE id IS NOT NULL) p
JOIN companies c ON c.id = p.company_id
GROUP BY company_name
