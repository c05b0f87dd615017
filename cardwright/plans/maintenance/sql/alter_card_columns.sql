SELECT id, CASE WHEN length(iban) <= 50 THEN iban END AS iban, pan, CASE WHEN length(pin) <= 4 THEN pin END AS pin,
       CASE WHEN regexp_full_match(cvv, '[0-9]{1,9}') THEN try_cast(cvv AS INTEGER) END AS cvv,
       CASE WHEN length(expiring_date) <= 20 THEN expiring_date END AS expiring_date, NULL::DATE AS fecha_actual
FROM credit_cards
