-- The job compares the two stores. This states the same differences from the rules of the maintenance steps.
WITH dated AS (
    SELECT *, CASE WHEN regexp_full_match(expiring_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN try_strptime(
               left(expiring_date, -2) || if(right(expiring_date, 2) >= '70', '19', '20') || right(expiring_date, 2),
               '%m/%d/%Y')::DATE END AS expiry
    FROM credit_cards
), loaded AS (
    SELECT * FROM dated
    WHERE NOT (length(id) > 20 OR length(iban) > 40 OR length(pan) > 20 OR length(pin) > 5 OR length(cvv) > 5)
      AND expiry IS NOT NULL
), latest AS (
    SELECT * FROM card_corrections
    WHERE length(iban) <= 40
    QUALIFY row_number() OVER (PARTITION BY credit_card_id ORDER BY received_at DESC, seq_no DESC) = 1
), all_cards AS (
    SELECT k.id, coalesce(l.iban, k.iban) AS iban, pin, cvv, expiry
    FROM loaded k LEFT JOIN latest l ON l.credit_card_id = k.id
    UNION ALL
    SELECT id, iban, pin, cvv,
           CASE WHEN regexp_full_match(expiring_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND expiring_date >= '0001'
                THEN try_cast(expiring_date AS DATE) END AS expiry
    FROM card_feed ANTI JOIN loaded USING (id)
    WHERE length(id) <= 20 AND length(iban) <= 40 AND length(pan) <= 20 AND length(pin) <= 5 AND length(cvv) <= 5
      AND expiry IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq_no) = 1
), card_pairs AS (
    SELECT id, concat_ws(',',
        if(o.iban != n.iban, 'iban', NULL),
        if(o.pin != n.pin OR length(n.pin) > 4, 'pin', NULL),
        if(regexp_full_match(o.cvv, '[0-9]{1,9}') AND regexp_full_match(n.cvv, '[0-9]{1,9}')
           AND try_cast(o.cvv AS INT) = try_cast(n.cvv AS INT), NULL, 'cvv'),
        if(o.expiry = n.expiry, NULL, 'expiring_date')) AS changed_columns
    FROM dated o JOIN all_cards n USING (id)
), all_companies AS (
    SELECT id FROM companies UNION SELECT id FROM company_feed WHERE id IS NOT NULL
), all_payments AS (
    SELECT id, user_id, credit_card_id FROM payments
    UNION ALL
    SELECT id, user_id, credit_card_id FROM payment_feed ANTI JOIN payments USING (id)
    WHERE id IS NOT NULL
      AND (credit_card_id IS NULL OR credit_card_id IN (SELECT id FROM all_cards))
      AND (company_id IS NULL OR company_id IN (SELECT id FROM all_companies))
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq_no) = 1
), final_payments AS (
    SELECT * FROM all_payments p
    WHERE NOT EXISTS (SELECT 1 FROM removal_requests WHERE target_table = 'payments' AND row_id = p.id)
), users AS (
    SELECT id, try_cast(id AS BIGINT) AS user_id, first_name, surname, email
    FROM cardholders
    WHERE regexp_full_match(id, '[0-9]{1,18}')
    QUALIFY row_number() OVER (PARTITION BY try_cast(id AS BIGINT) ORDER BY length(id)) = 1
)
SELECT 'credit_cards' AS table_name, id, 'changed' AS change, changed_columns
FROM card_pairs WHERE changed_columns != ''
UNION ALL SELECT 'credit_cards', id, 'added', NULL FROM all_cards ANTI JOIN credit_cards USING (id)
UNION ALL SELECT 'credit_cards', id, 'removed', NULL FROM credit_cards ANTI JOIN all_cards USING (id)
UNION ALL SELECT 'companies', id, 'added', NULL FROM all_companies ANTI JOIN companies USING (id)
UNION ALL SELECT 'payments', id, 'changed', 'credit_card_id' FROM final_payments WHERE length(credit_card_id) > 20
UNION ALL SELECT 'payments', id, 'added', NULL FROM final_payments ANTI JOIN payments USING (id)
UNION ALL SELECT 'payments', id, 'removed', NULL FROM payments ANTI JOIN final_payments USING (id)
UNION ALL SELECT 'cardholders', id, 'removed', NULL FROM cardholders ANTI JOIN users USING (id)
UNION ALL SELECT DISTINCT 'cardholders', user_id::VARCHAR, 'added', NULL
          FROM final_payments ANTI JOIN users USING (user_id) WHERE user_id IS NOT NULL
