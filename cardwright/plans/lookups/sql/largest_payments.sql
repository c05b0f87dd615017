SELECT * REPLACE (amount::DOUBLE AS amount) FROM payments ORDER BY amount DESC NULLS LAST, id LIMIT 10
