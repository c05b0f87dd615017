SELECT p.* REPLACE (amount::DOUBLE AS amount)
FROM payments p JOIN companies c ON c.id = p.company_id
WHERE country = 'Germany'
