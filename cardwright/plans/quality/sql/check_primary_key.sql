SELECT table_name, id, count(*) FILTER (is_stored) AS stored_rows, count(*) FILTER (NOT is_stored) AS feed_rows
FROM (
    SELECT 'payments' AS table_name, id, true AS is_stored FROM payments
    UNION ALL SELECT 'payments', id, false FROM payment_feed
    UNION ALL SELECT 'companies', id, true FROM companies
    UNION ALL SELECT 'companies', id, false FROM company_feed
    UNION ALL SELECT 'credit_cards', id, true FROM credit_cards
    UNION ALL SELECT 'credit_cards', id, false FROM card_feed
)
GROUP BY table_name, id
HAVING id IS NULL OR count(*) > 1
