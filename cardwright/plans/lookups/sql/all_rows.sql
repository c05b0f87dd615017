SELECT * REPLACE (amount::DOUBLE AS amount) FROM payments
