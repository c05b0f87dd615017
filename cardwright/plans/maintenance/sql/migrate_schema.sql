WITH users AS (
    SELECT try_cast(id AS BIGINT) AS user_id, first_name, surname, email
    FROM cardholders
    WHERE regexp_full_match(id, '[0-9]{1,18}')
    QUALIFY row_number() OVER (PARTITION BY try_cast(id AS BIGINT) ORDER BY length(id)) = 1
), payers AS (
    SELECT user_id, count(*) AS payments FROM payments WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT user_id AS id, first_name, surname, email AS personal_email, users.user_id IS NULL AS placeholder,
       coalesce(payments, 0) AS payment_count
FROM users FULL JOIN payers USING (user_id)
