SELECT * REPLACE (CASE WHEN length(pin) <= 4 THEN pin END AS pin) FROM credit_cards
