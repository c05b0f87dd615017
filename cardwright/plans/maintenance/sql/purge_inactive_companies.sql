SELECT * FROM companies WHERE id IN (SELECT company_id FROM payments UNION SELECT company_id FROM payment_feed)
