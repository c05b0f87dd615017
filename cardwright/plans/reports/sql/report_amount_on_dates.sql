SELECT company_name, phone AS phone_number, country, paid_at::DATE AS date, amount::DOUBLE AS amount
FROM payments p JOIN companies c ON c.id = p.company_id
WHERE p.amount >= 350 AND p.amount <= 400 AND date IN (DATE '2015-04-29', DATE '2018-07-20', DATE '2024-03-13')
