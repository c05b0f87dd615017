WITH kept (target_table, kept_rows, kept_amount) AS (
    SELECT 'payments', count(*), sum(amount)::DOUBLE FROM payments
    WHERE id NOT IN (SELECT row_id FROM removal_requests WHERE target_table = 'payments')
    UNION ALL
    SELECT 'credit_cards', count(*), sum(amount)::DOUBLE FROM payments
    WHERE credit_card_id NOT IN (SELECT row_id FROM removal_requests WHERE target_table = 'credit_cards')
    UNION ALL
    SELECT 'companies', count(*), sum(amount)::DOUBLE FROM payments
    WHERE company_id NOT IN (SELECT row_id FROM removal_requests WHERE target_table = 'companies')
)
SELECT target_table, count(DISTINCT row_id) AS listed_keys, count(seq_no) > count(row_id) AS list_has_null,
       kept_rows, kept_amount
FROM kept LEFT JOIN removal_requests USING (target_table)
GROUP BY ALL
