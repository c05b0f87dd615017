SELECT * REPLACE (CASE WHEN regexp_full_match(cvv, '[0-9]{1,9}') THEN try_cast(cvv AS INTEGER) END AS cvv)
FROM credit_cards
