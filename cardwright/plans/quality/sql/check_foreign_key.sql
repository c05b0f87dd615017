WITH refs (constraint_name, payment_id, reference, found) AS (
    SELECT 'company_transaction', id, company_id, company_id IN (SELECT id FROM companies)
    FROM payments
    UNION ALL
    SELECT 'card_transaction', id, credit_card_id, credit_card_id IN (SELECT id FROM credit_cards)
    FROM payments
    UNION ALL
    SELECT 'user_transaction', id, user_id::VARCHAR,
           user_id IN (SELECT try_cast(id AS BIGINT) FROM cardholders WHERE regexp_full_match(id, '[0-9]{1,18}'))
    FROM payments
)
SELECT constraint_name, payment_id, reference AS missing_key FROM refs WHERE reference IS NOT NULL AND NOT found
