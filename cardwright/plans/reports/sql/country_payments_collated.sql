SELECT p.id, company_id, country, paid_at, amount::DOUBLE AS amount
FROM payments p JOIN companies c ON c.id = p.company_id
WHERE lower(strip_accents(country)) = 'germany'
