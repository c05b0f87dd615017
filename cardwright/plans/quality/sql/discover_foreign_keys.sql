WITH cells (table_name, column_name, content) AS (
    SELECT 'payments', * FROM (UNPIVOT (
        SELECT credit_card_id, company_id, user_id::VARCHAR AS user_id
        FROM payments) ON COLUMNS(*))
    UNION
    SELECT 'companies', * FROM (UNPIVOT (
        SELECT company_name, phone, country, website
        FROM companies) ON COLUMNS(*))
    UNION
    SELECT 'credit_cards', * FROM (UNPIVOT (
        SELECT iban, pan, pin, cvv, expiring_date
        FROM credit_cards) ON COLUMNS(*))
    UNION
    SELECT 'cardholders', * FROM (UNPIVOT (
        SELECT first_name, surname, email
        FROM cardholders) ON COLUMNS(*))
    UNION
    SELECT 'payment_feed', * FROM (UNPIVOT (
        SELECT seq_no::VARCHAR AS seq_no, id, credit_card_id, company_id, user_id::VARCHAR AS user_id
        FROM payment_feed) ON COLUMNS(*))
    UNION
    SELECT 'card_feed', * FROM (UNPIVOT (
        SELECT seq_no::VARCHAR AS seq_no, id, iban, pan, pin, cvv, expiring_date
        FROM card_feed) ON COLUMNS(*))
    UNION
    SELECT 'company_feed', * FROM (UNPIVOT (
        SELECT seq_no::VARCHAR AS seq_no, id, company_name, phone, country, website
        FROM company_feed) ON COLUMNS(*))
    UNION
    SELECT 'card_corrections', * FROM (UNPIVOT (
        SELECT seq_no::VARCHAR AS seq_no, credit_card_id, iban
        FROM card_corrections) ON COLUMNS(*))
    UNION
    SELECT 'removal_requests', * FROM (UNPIVOT (
        SELECT seq_no::VARCHAR AS seq_no, target_table, row_id
        FROM removal_requests) ON COLUMNS(*))
), ids (referenced_table_name, content) AS (
    SELECT 'payments', id FROM payments
    UNION SELECT 'companies', id FROM companies
    UNION SELECT 'credit_cards', id FROM credit_cards
    UNION SELECT 'cardholders', try_cast(id AS BIGINT)::VARCHAR FROM cardholders
          WHERE regexp_full_match(id, '[0-9]{1,18}')
)
SELECT table_name, column_name, distinct_values, referenced_table_name, count(*) AS matched_values,
       count(*) / distinct_values AS coverage
FROM (SELECT *, count(*) OVER (PARTITION BY table_name, column_name) AS distinct_values FROM cells)
JOIN ids USING (content)
WHERE (column_name IN ('user_id', 'seq_no')) = (referenced_table_name = 'cardholders')
GROUP BY 1, 2, 3, 4
HAVING coverage >= 0.5
