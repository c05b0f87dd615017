SELECT 'payments' AS table_name, count(*) AS row_count, 9 AS column_count FROM payments
UNION ALL SELECT 'companies', count(*), 5 FROM companies
UNION ALL SELECT 'credit_cards', count(*), 6 FROM credit_cards
UNION ALL SELECT 'cardholders', count(*), 4 FROM cardholders
