SELECT 'card_feed' AS table_name, seq_no, column_name, card_id AS id
FROM (SELECT id AS card_id, * FROM card_feed)
UNPIVOT INCLUDE NULLS (content FOR column_name IN (id, iban, pan, pin, cvv, expiring_date))
WHERE content IS NULL
UNION SELECT 'company_feed', seq_no, 'id', id FROM company_feed WHERE id IS NULL
UNION SELECT 'payment_feed', seq_no, 'id', id FROM payment_feed WHERE id IS NULL
