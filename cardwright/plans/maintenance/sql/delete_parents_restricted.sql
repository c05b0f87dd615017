WITH remaining AS (
    SELECT * FROM payments p
    WHERE NOT EXISTS (SELECT 1 FROM removal_requests WHERE target_table = 'payments' AND row_id = p.id)
), requested (target_table, row_id, found, blocking_payments) AS (
    SELECT target_table, row_id, row_id IN (SELECT id FROM credit_cards),
           (SELECT count(*) FROM remaining WHERE credit_card_id = row_id)
    FROM removal_requests WHERE target_table = 'credit_cards'
    UNION
    SELECT target_table, row_id, row_id IN (SELECT id FROM companies),
           (SELECT count(*) FROM remaining WHERE company_id = row_id)
    FROM removal_requests WHERE target_table = 'companies'
)
SELECT target_table, row_id,
       CASE WHEN NOT found THEN 'not_found' WHEN blocking_payments > 0 THEN 'blocked' ELSE 'deleted' END AS outcome,
       blocking_payments
FROM requested
WHERE row_id IS NOT NULL
