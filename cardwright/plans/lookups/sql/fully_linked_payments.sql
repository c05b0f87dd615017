WITH users AS (
    SELECT try_cast(id AS BIGINT) AS user_id, first_name, surname, email
    FROM cardholders
    WHERE regexp_full_match(id, '[0-9]{1,18}')
    QUALIFY row_number() OVER (PARTITION BY try_cast(id AS BIGINT) ORDER BY length(id)) = 1
)
SELECT p.id, amount::DOUBLE AS amount, email, iban, company_name
FROM payments p JOIN companies c ON c.id = p.company_id
JOIN credit_cards k ON k.id = p.credit_card_id
JOIN users USING (user_id)
