SELECT DISTINCT credit_card_id, user_id FROM payments
