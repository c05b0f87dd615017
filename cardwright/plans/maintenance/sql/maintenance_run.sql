WITH latest AS (
    SELECT * FROM card_corrections
    WHERE length(iban) <= 40
    QUALIFY row_number() OVER (PARTITION BY credit_card_id ORDER BY received_at DESC, seq_no DESC) = 1
), corrected AS (
    SELECT k.id, coalesce(l.iban, k.iban) AS iban
    FROM (
        SELECT * FROM credit_cards
        WHERE NOT (length(id) > 20 OR length(iban) > 40 OR length(pan) > 20 OR length(pin) > 5 OR length(cvv) > 5)
          AND CASE WHEN regexp_full_match(expiring_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN try_strptime(
              left(expiring_date, -2) || if(right(expiring_date, 2) >= '70', '19', '20') || right(expiring_date, 2),
              '%m/%d/%Y')::DATE END IS NOT NULL
    ) k
    LEFT JOIN latest l ON l.credit_card_id = k.id
), all_cards AS (
    SELECT id, iban FROM corrected
    UNION ALL
    SELECT id, iban FROM card_feed ANTI JOIN corrected USING (id)
    WHERE length(id) <= 20 AND length(iban) <= 40 AND length(pan) <= 20 AND length(pin) <= 5 AND length(cvv) <= 5
      AND regexp_full_match(expiring_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_cast(expiring_date AS DATE) >= DATE '0001-01-01'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq_no) = 1
), all_companies AS (
    SELECT id, company_name FROM companies
    UNION ALL
    SELECT id, company_name FROM company_feed ANTI JOIN companies USING (id)
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq_no) = 1
), offered AS (
    SELECT f.*, iban, company_name,
           CASE WHEN credit_card_id IS NOT NULL AND k.id IS NULL THEN 'unknown_card'
                WHEN company_id IS NOT NULL AND c.id IS NULL THEN 'unknown_company' END AS fault
    FROM (SELECT DISTINCT * FROM payment_feed) f
    LEFT JOIN all_cards k ON k.id = f.credit_card_id
    LEFT JOIN all_companies c ON c.id = f.company_id
), judged AS (
    SELECT *, CASE WHEN id IS NULL THEN 'missing_id'
                   WHEN id IN (SELECT id FROM payments) THEN 'duplicate'
                   WHEN seq_no > min(seq_no) FILTER (fault IS NULL) OVER (PARTITION BY id) THEN 'duplicate'
                   ELSE coalesce(fault, 'inserted') END AS status
    FROM offered
), all_payments AS (
    SELECT id, credit_card_id, company_id, user_id FROM payments
    UNION ALL
    SELECT id, credit_card_id, company_id, user_id FROM judged WHERE status = 'inserted'
), users AS (
    SELECT try_cast(id AS BIGINT) AS user_id, first_name, surname, email
    FROM cardholders
    WHERE regexp_full_match(id, '[0-9]{1,18}')
    QUALIFY row_number() OVER (PARTITION BY try_cast(id AS BIGINT) ORDER BY length(id)) = 1
)
SELECT p.id AS transaction_id, first_name, surname AS given_name, iban, company_name
FROM all_payments p
JOIN all_cards k ON k.id = p.credit_card_id
JOIN all_companies c ON c.id = p.company_id
LEFT JOIN users USING (user_id)
WHERE p.user_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM removal_requests WHERE target_table = 'payments' AND row_id = p.id)
