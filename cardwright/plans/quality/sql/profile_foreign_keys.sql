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
SELECT constraint_name, 'payments' AS table_name, column_name, referenced_table_name, 'id' AS referenced_column_name,
       count(reference) FILTER (found) AS matched_rows,
       count(payment_id) - count(reference) AS null_rows,
       count(reference) FILTER (NOT found) AS orphan_rows,
       count(DISTINCT reference) FILTER (NOT found) AS orphan_keys
FROM (VALUES ('company_transaction', 'company_id', 'companies'),
             ('card_transaction', 'credit_card_id', 'credit_cards'),
             ('user_transaction', 'user_id', 'cardholders'))
             AS keys (constraint_name, column_name, referenced_table_name)
LEFT JOIN refs USING (constraint_name)
GROUP BY ALL
