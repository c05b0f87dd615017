SELECT DISTINCT seq_no,
       CASE WHEN id IS NULL THEN 'missing_id'
            WHEN credit_card_id IS NOT NULL AND credit_card_id NOT IN (SELECT id FROM credit_cards) THEN 'unknown_card'
            WHEN company_id IS NOT NULL AND company_id NOT IN (SELECT id FROM companies) THEN 'unknown_company'
            ELSE 'landed' END AS status,
       id, credit_card_id, company_id, user_id, lat, longitude, paid_at, amount::DOUBLE AS amount, declined, received_at
FROM payment_feed
