WITH numbered AS (
    SELECT CASE WHEN regexp_full_match(id, '[0-9]{1,18}') THEN try_cast(id AS BIGINT) END AS number FROM cardholders
), changes (table_name, column_name, unfit_rows) AS (
    SELECT 'cardholders', 'id', count(*)
    FROM (SELECT * FROM numbered QUALIFY number IS NULL OR count(*) OVER (PARTITION BY number) > 1)
    UNION ALL SELECT 'cardholders', 'email', 0
    UNION ALL SELECT 'companies', 'website', 0
    UNION ALL SELECT 'payments', 'credit_card_id', count(*) FROM payments WHERE length(credit_card_id) > 20
    UNION ALL SELECT 'credit_cards', 'iban', count(*) FROM credit_cards WHERE length(iban) > 50
    UNION ALL SELECT 'credit_cards', 'pin', count(*) FROM credit_cards WHERE length(pin) > 4
    UNION ALL SELECT 'credit_cards', 'expiring_date', count(*) FROM credit_cards WHERE length(expiring_date) > 20
    UNION ALL SELECT 'credit_cards', 'cvv', count(*) FROM credit_cards WHERE NOT regexp_full_match(cvv, '[0-9]{1,9}')
    UNION ALL SELECT 'credit_cards', 'fecha_actual', 0
)
SELECT *, sum(unfit_rows) OVER (PARTITION BY table_name) = 0 AS applied FROM changes
