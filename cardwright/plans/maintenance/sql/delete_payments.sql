SELECT * REPLACE (amount::DOUBLE AS amount)
FROM payments p
WHERE NOT EXISTS (SELECT 1 FROM removal_requests WHERE target_table = 'payments' AND row_id = p.id)
