WITH dated AS (
    SELECT *, CASE WHEN regexp_full_match(expiring_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN try_strptime(
               left(expiring_date, -2) || if(right(expiring_date, 2) >= '70', '19', '20') || right(expiring_date, 2),
               '%m/%d/%Y')::DATE END AS expiry
    FROM credit_cards
), loaded AS (
    SELECT * FROM dated
    WHERE NOT (length(id) > 20 OR length(iban) > 40 OR length(pan) > 20 OR length(pin) > 5 OR length(cvv) > 5)
      AND expiry IS NOT NULL
), offered_cards AS (
    SELECT DISTINCT seq_no, id,
           coalesce(length(id) > 20 OR length(iban) > 50 OR length(pin) > 4 OR length(expiring_date) > 20
                    OR NOT regexp_full_match(cvv, '[0-9]{1,9}'), false) AS unfit,
           CASE WHEN regexp_full_match(expiring_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND expiring_date >= '0001'
                THEN try_cast(expiring_date AS DATE) END AS expiry
    FROM card_feed
), judged_cards AS (
    SELECT *, CASE WHEN id IS NULL THEN 'missing_id'
                   WHEN id IN (SELECT id FROM loaded) THEN 'duplicate'
                   WHEN seq_no > min(seq_no) FILTER (NOT unfit) OVER (PARTITION BY id) THEN 'duplicate'
                   WHEN unfit THEN 'unfit'
                   ELSE 'inserted' END AS status
    FROM offered_cards
), all_cards AS (
    SELECT id, expiry FROM loaded UNION ALL SELECT id, expiry FROM judged_cards WHERE status = 'inserted'
), judged_companies AS (
    SELECT *, CASE WHEN id IS NULL THEN 'missing_id'
                   WHEN id IN (SELECT id FROM companies) OR seq_no > min(seq_no) OVER (PARTITION BY id) THEN 'duplicate'
                   ELSE 'inserted' END AS status
    FROM (SELECT DISTINCT seq_no, id FROM company_feed)
), users AS (
    SELECT id, try_cast(id AS BIGINT) AS user_id, first_name, surname, email
    FROM cardholders
    WHERE regexp_full_match(id, '[0-9]{1,18}')
    QUALIFY row_number() OVER (PARTITION BY try_cast(id AS BIGINT) ORDER BY length(id)) = 1
), offered_payments AS (
    SELECT seq_no, f.id, expiry, email,
           CASE WHEN credit_card_id IS NOT NULL AND k.id IS NULL THEN 'unknown_card'
                WHEN company_id IS NOT NULL AND c.id IS NULL THEN 'unknown_company'
                WHEN f.user_id IS NOT NULL AND known.user_id IS NULL THEN 'unknown_user' END AS fault
    FROM (SELECT DISTINCT * FROM payment_feed) f
    LEFT JOIN all_cards k ON k.id = f.credit_card_id
    LEFT JOIN (SELECT id FROM companies UNION SELECT id FROM company_feed) c ON c.id = f.company_id
    LEFT JOIN (SELECT user_id FROM users UNION SELECT user_id FROM payments) known ON known.user_id = f.user_id
    LEFT JOIN users u ON u.user_id = f.user_id
), judged_payments AS (
    SELECT *, CASE WHEN id IS NULL THEN 'missing_id'
                   WHEN id IN (SELECT id FROM payments) THEN 'duplicate'
                   WHEN seq_no > min(seq_no) FILTER (fault IS NULL) OVER (PARTITION BY id) THEN 'duplicate'
                   ELSE coalesce(fault, 'inserted') END AS status
    FROM offered_payments
)
SELECT feed_name, seq_no, id, status,
       if(status = 'inserted', expiry, NULL) AS expiry, if(status = 'inserted', email, NULL) AS personal_email
FROM (
    SELECT 'payment_feed' AS feed_name, seq_no, id, status, expiry, email FROM judged_payments
    UNION ALL SELECT 'card_feed', seq_no, id, status, expiry, NULL FROM judged_cards
    UNION ALL SELECT 'company_feed', seq_no, id, status, NULL, NULL FROM judged_companies
)
