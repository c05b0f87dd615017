SELECT * EXCLUDE (pan) FROM credit_cards
