SELECT id, iban, pan, pin, cvv,
       CASE WHEN regexp_full_match(expiring_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN try_strptime(
           left(expiring_date, -2) || if(right(expiring_date, 2) >= '70', '19', '20') || right(expiring_date, 2),
           '%m/%d/%Y')::DATE
            WHEN regexp_full_match(expiring_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND expiring_date >= '0001'
            THEN try_cast(expiring_date AS DATE) END AS expiring_date
FROM credit_cards
