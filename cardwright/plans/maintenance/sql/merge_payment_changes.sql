WITH deciding AS (
    SELECT * FROM (
        SELECT *, 1 AS precedence FROM payment_feed
        UNION ALL BY NAME
        SELECT row_id AS id, received_at, 2 AS precedence FROM removal_requests WHERE target_table = 'payments'
        UNION ALL BY NAME
        SELECT *, 0 AS precedence FROM payments
    )
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC NULLS LAST, precedence DESC, seq_no DESC) = 1
)
SELECT id, credit_card_id, company_id, user_id, lat, longitude, paid_at, amount::DOUBLE AS amount, declined,
       seq_no AS source_seq_no
FROM deciding
WHERE id IS NOT NULL AND precedence < 2
