SELECT count(*) AS card_count FROM credit_cards
