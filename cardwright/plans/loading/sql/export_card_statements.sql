SELECT row_number() OVER (ORDER BY credit_card_id NULLS FIRST, paid_at NULLS FIRST, p.id) AS row_no,
       p.id, credit_card_id, iban, company_name, paid_at, amount::DOUBLE AS amount
FROM payments p
LEFT JOIN credit_cards k ON k.id = p.credit_card_id
LEFT JOIN companies c ON c.id = p.company_id
