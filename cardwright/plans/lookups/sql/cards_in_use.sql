SELECT id, iban, expiring_date FROM credit_cards WHERE id IN (SELECT credit_card_id FROM payments)
