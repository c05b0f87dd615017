WITH declared (table_name, column_name, ordinal_position, data_type, is_nullable, column_key) AS (VALUES
    ('payments', 'id', 1, 'string', 'NO', 'PRI'),
    ('payments', 'credit_card_id', 2, 'string', 'YES', 'MUL'),
    ('payments', 'company_id', 3, 'string', 'YES', 'MUL'),
    ('payments', 'user_id', 4, 'bigint', 'YES', 'MUL'),
    ('payments', 'lat', 5, 'double', 'YES', ''),
    ('payments', 'longitude', 6, 'double', 'YES', ''),
    ('payments', 'paid_at', 7, 'timestamp_ntz', 'YES', ''),
    ('payments', 'amount', 8, 'decimal(10,2)', 'YES', ''),
    ('payments', 'declined', 9, 'tinyint', 'YES', ''),
    ('companies', 'id', 1, 'string', 'NO', 'PRI'),
    ('companies', 'company_name', 2, 'string', 'YES', ''),
    ('companies', 'phone', 3, 'string', 'YES', ''),
    ('companies', 'country', 4, 'string', 'YES', ''),
    ('companies', 'website', 5, 'string', 'YES', ''),
    ('credit_cards', 'id', 1, 'string', 'NO', 'PRI'),
    ('credit_cards', 'iban', 2, 'string', 'NO', ''),
    ('credit_cards', 'pan', 3, 'string', 'NO', ''),
    ('credit_cards', 'pin', 4, 'string', 'NO', ''),
    ('credit_cards', 'cvv', 5, 'string', 'NO', ''),
    ('credit_cards', 'expiring_date', 6, 'string', 'NO', ''),
    ('cardholders', 'id', 1, 'string', 'NO', 'PRI'),
    ('cardholders', 'first_name', 2, 'string', 'YES', ''),
    ('cardholders', 'surname', 3, 'string', 'YES', ''),
    ('cardholders', 'email', 4, 'string', 'YES', '')
), counted (table_name, column_name, counts) AS (
    SELECT 'payments', * FROM (
        UNPIVOT (SELECT [count(*) - count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM payments) ON COLUMNS(*))
    UNION ALL
    SELECT 'companies', * FROM (
        UNPIVOT (SELECT [count(*) - count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM companies) ON COLUMNS(*))
    UNION ALL
    SELECT 'credit_cards', * FROM (
        UNPIVOT (SELECT [count(*) - count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM credit_cards) ON COLUMNS(*))
    UNION ALL
    SELECT 'cardholders', * FROM (
        UNPIVOT (SELECT [count(*) - count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM cardholders) ON COLUMNS(*))
)
SELECT declared.*, counts[1] AS null_count, counts[2] AS distinct_count
FROM declared JOIN counted USING (table_name, column_name)
