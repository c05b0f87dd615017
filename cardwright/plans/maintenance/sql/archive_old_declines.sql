SELECT * REPLACE (amount::DOUBLE AS amount)
FROM payments
WHERE declined IS NULL OR declined = 0 OR paid_at IS NULL OR paid_at >= TIMESTAMP '2020-01-01'
