SELECT * REPLACE (if(regexp_matches(iban, '[ a-z]'), upper(replace(iban, ' ', '')), iban) AS iban) FROM credit_cards
