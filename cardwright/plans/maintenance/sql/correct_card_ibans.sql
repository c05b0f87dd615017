WITH latest AS (
    SELECT * FROM card_corrections
    WHERE length(iban) <= 40
    QUALIFY row_number() OVER (PARTITION BY credit_card_id ORDER BY received_at DESC, seq_no DESC) = 1
)
SELECT id, coalesce(l.iban, k.iban) AS iban, pan, pin, cvv, expiring_date,
       CASE WHEN l.iban != k.iban THEN k.iban END AS previous_iban
FROM credit_cards k LEFT JOIN latest l ON l.credit_card_id = k.id
