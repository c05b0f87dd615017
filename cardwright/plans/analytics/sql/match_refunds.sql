WITH matched AS (
    SELECT r.*, p.id AS purchase_id, p.amount AS purchase_amount
    FROM payments r
    LEFT JOIN payments p
      ON p.credit_card_id = r.credit_card_id AND p.company_id = r.company_id
     AND p.declined = 0 AND p.amount > 0 AND p.paid_at <= r.paid_at
    WHERE r.declined = 0 AND r.amount < 0
      AND r.credit_card_id IS NOT NULL AND r.company_id IS NOT NULL AND r.paid_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY p.paid_at DESC, p.id DESC) = 1
), running AS (
    SELECT *, CASE WHEN purchase_id IS NOT NULL
                   THEN -sum(amount) OVER (PARTITION BY purchase_id ORDER BY paid_at, id) END AS refunded
    FROM matched
)
SELECT id, credit_card_id, company_id, amount::DOUBLE AS amount,
       purchase_id, purchase_amount::DOUBLE AS purchase_amount, refunded::DOUBLE AS refunded_total,
       CASE WHEN purchase_id IS NULL THEN 'no_purchase'
            WHEN refunded > purchase_amount THEN 'exceeds_purchase'
            ELSE 'matched' END AS status
FROM running
