WITH all_cards AS (
    SELECT id, iban FROM credit_cards
    UNION ALL
    SELECT id, iban FROM card_feed ANTI JOIN credit_cards USING (id)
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
)
SELECT seq_no, id, status, CASE WHEN status = 'inserted' THEN iban END AS iban,
       CASE WHEN status = 'inserted' THEN company_name END AS company_name
FROM judged
