SELECT user_id FROM payments
EXCEPT
SELECT try_cast(id AS BIGINT) FROM cardholders WHERE regexp_full_match(id, '[0-9]{1,18}')
