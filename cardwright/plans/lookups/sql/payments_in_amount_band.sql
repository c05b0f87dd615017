SELECT * REPLACE (amount::DOUBLE AS amount) FROM payments WHERE amount BETWEEN 350 AND 400
