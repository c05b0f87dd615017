WITH timeline AS (
    SELECT id AS credit_card_id, iban, NULL::TIMESTAMP AS valid_from FROM credit_cards
    UNION ALL
    SELECT credit_card_id, iban, received_at FROM card_corrections
    WHERE length(iban) <= 40 AND credit_card_id IN (SELECT id FROM credit_cards)
    QUALIFY row_number() OVER (PARTITION BY credit_card_id, received_at ORDER BY seq_no DESC) = 1
), changes AS (
    SELECT * FROM timeline
    QUALIFY iban IS DISTINCT FROM lag(iban) OVER (PARTITION BY credit_card_id ORDER BY valid_from NULLS FIRST)
)
SELECT credit_card_id, (row_number() OVER card)::INTEGER AS version_no, iban, valid_from,
       lead(valid_from) OVER card AS valid_to
FROM changes
WINDOW card AS (PARTITION BY credit_card_id ORDER BY valid_from NULLS FIRST)
