SELECT p.id, paid_at, amount::DOUBLE AS amount, company_name, country
FROM payments p JOIN companies c ON c.id = p.company_id
