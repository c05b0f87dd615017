WITH judged AS (
    SELECT *, CASE WHEN regexp_full_match(expiring_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN try_strptime(
               left(expiring_date, -2) || if(right(expiring_date, 2) >= '70', '19', '20') || right(expiring_date, 2),
               '%m/%d/%Y')::DATE END AS expiry,
           CASE WHEN length(id) > 20 OR length(iban) > 40 OR length(pan) > 20 OR length(pin) > 5 OR length(cvv) > 5
                     OR length(expiring_date) > 10 THEN 'too_long'
                WHEN expiry IS NULL THEN 'bad_expiry'
                ELSE 'loaded' END AS verdict
    FROM credit_cards
), used AS (
    SELECT credit_card_id AS id, count(*) AS uses FROM payments WHERE credit_card_id IS NOT NULL GROUP BY ALL
)
SELECT id, coalesce(verdict, 'missing') AS status, iban, pan, pin, cvv,
       CASE WHEN verdict = 'loaded' THEN expiry END AS expiring_date, coalesce(uses, 0) AS payment_count
FROM judged FULL JOIN used USING (id)
