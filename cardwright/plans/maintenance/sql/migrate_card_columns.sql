SELECT id, CASE WHEN length(iban) <= 50 THEN iban END AS iban, CASE WHEN length(pin) <= 4 THEN pin END AS pin,
       CASE WHEN regexp_full_match(cvv, '[0-9]{1,9}') THEN try_cast(cvv AS INTEGER) END AS cvv,
       CASE WHEN regexp_full_match(expiring_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN try_strptime(
           left(expiring_date, -2) || if(right(expiring_date, 2) >= '70', '19', '20') || right(expiring_date, 2),
           '%m/%d/%Y')::DATE END::VARCHAR AS expiring_date,
       NULL::DATE AS fecha_actual
FROM credit_cards
