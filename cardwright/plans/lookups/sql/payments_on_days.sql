SELECT * REPLACE (amount::DOUBLE AS amount) FROM payments
WHERE paid_at::DATE IN (DATE '2015-04-29', DATE '2018-07-20', DATE '2024-03-13')
