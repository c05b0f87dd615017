SELECT *, false AS placeholder FROM companies
UNION ALL BY NAME
SELECT company_id AS id, true AS placeholder
FROM (SELECT company_id FROM payments UNION SELECT company_id FROM payment_feed EXCEPT SELECT id FROM companies)
WHERE company_id IS NOT NULL
