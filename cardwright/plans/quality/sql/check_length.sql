WITH limits (column_name, max_length) AS (
    VALUES ('id', 20), ('iban', 40), ('pan', 20), ('pin', 5), ('cvv', 5), ('expiring_date', 10)
)
SELECT DISTINCT seq_no, column_name, length(content)::INTEGER AS actual_length, max_length
FROM (UNPIVOT card_feed ON COLUMNS(* EXCLUDE (seq_no)) INTO NAME column_name VALUE content)
JOIN limits USING (column_name)
WHERE length(content) > max_length
