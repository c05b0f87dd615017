SELECT * FROM credit_cards
