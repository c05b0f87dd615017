SELECT * REPLACE (amount::DOUBLE AS amount) FROM payments WHERE amount IS NOT NULL AND paid_at IS NULL
