SELECT id, lag(id) OVER charge AS previous_id, credit_card_id, company_id, amount::DOUBLE AS amount,
       (epoch_us(paid_at) - epoch_us(lag(paid_at) OVER charge)) / 1e6 AS gap_seconds
FROM payments
WHERE declined = 0 AND amount > 0 AND credit_card_id IS NOT NULL AND company_id IS NOT NULL AND paid_at IS NOT NULL
WINDOW charge AS (PARTITION BY credit_card_id, company_id, amount ORDER BY paid_at, id)
QUALIFY gap_seconds <= 120
