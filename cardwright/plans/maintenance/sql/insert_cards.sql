SELECT id, iban, pan, pin, cvv, try_cast(expiring_date AS DATE) AS expiring_date, seq_no
FROM card_feed ANTI JOIN credit_cards USING (id)
WHERE length(id) <= 20 AND length(iban) <= 40 AND length(pan) <= 20 AND length(pin) <= 5 AND length(cvv) <= 5
  AND regexp_full_match(expiring_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND try_cast(expiring_date AS DATE) >= DATE '0001-01-01'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq_no) = 1
