WITH latest AS (
    SELECT * FROM card_corrections
    WHERE length(iban) <= 40
    QUALIFY row_number() OVER (PARTITION BY credit_card_id ORDER BY received_at DESC, seq_no DESC) = 1
), by_instant AS (
    SELECT credit_card_id, received_at, arg_max(iban, seq_no) AS iban
    FROM card_corrections
    WHERE length(iban) <= 40
    GROUP BY ALL
)
SELECT p.id, p.credit_card_id, coalesce(t.iban, k.iban) AS iban_then, coalesce(l.iban, k.iban) AS iban_now,
       iban_then != iban_now AS corrected_since
FROM payments p
ASOF LEFT JOIN by_instant t ON t.credit_card_id = p.credit_card_id AND t.received_at <= p.paid_at
JOIN credit_cards k ON k.id = p.credit_card_id
LEFT JOIN latest l ON l.credit_card_id = p.credit_card_id
WHERE p.paid_at IS NOT NULL
