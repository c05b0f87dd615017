SELECT * REPLACE (amount::DOUBLE AS amount) FROM payments
WHERE company_id NOT IN (SELECT id FROM companies WHERE country = 'Germany')
