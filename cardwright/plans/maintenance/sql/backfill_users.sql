WITH users AS (
    SELECT try_cast(id AS BIGINT) AS user_id, first_name, surname, email
    FROM cardholders
    WHERE regexp_full_match(id, '[0-9]{1,18}')
    QUALIFY row_number() OVER (PARTITION BY try_cast(id AS BIGINT) ORDER BY length(id)) = 1
)
SELECT user_id AS id, first_name, surname, email AS personal_email
FROM users FULL JOIN (SELECT DISTINCT user_id FROM payments WHERE user_id IS NOT NULL) USING (user_id)
