SELECT p.id, credit_card_id, iban, amount::DOUBLE AS amount
FROM payments p LEFT JOIN credit_cards k ON k.id = p.credit_card_id
