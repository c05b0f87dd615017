SELECT id, iban, expiring_date FROM credit_cards k WHERE NOT EXISTS (SELECT 1 FROM payments WHERE credit_card_id = k.id)
