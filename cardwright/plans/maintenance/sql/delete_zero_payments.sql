SELECT * REPLACE (amount::DOUBLE AS amount) FROM payments WHERE amount IS DISTINCT FROM 0
