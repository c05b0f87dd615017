WITH valid AS (
    SELECT id FROM card_feed
    WHERE length(id) <= 20 AND length(iban) <= 40 AND length(pan) <= 20 AND length(pin) <= 5 AND length(cvv) <= 5
      AND regexp_full_match(expiring_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_cast(expiring_date AS DATE) >= DATE '0001-01-01'
)
SELECT DISTINCT seq_no, id, credit_card_id,
       CASE WHEN credit_card_id IS NULL THEN 'no_card'
            WHEN credit_card_id IN (SELECT id FROM credit_cards) THEN 'stored_card'
            WHEN credit_card_id IN (SELECT id FROM valid) THEN 'new_card'
            ELSE 'waiting' END AS status
FROM payment_feed
WHERE id IS NOT NULL
