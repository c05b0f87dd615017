WITH merged AS (
    SELECT * FROM (SELECT * FROM company_feed UNION ALL BY NAME SELECT * FROM companies)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq_no DESC NULLS LAST) = 1
), users AS (
    SELECT id, try_cast(id AS BIGINT) AS user_id, first_name, surname, email
    FROM cardholders
    WHERE regexp_full_match(id, '[0-9]{1,18}')
    QUALIFY row_number() OVER (PARTITION BY try_cast(id AS BIGINT) ORDER BY length(id)) = 1
)
SELECT 'technical' AS view_name, p.id AS transaction_id, first_name, surname AS given_name,
       if(length(iban) <= 50, iban, NULL) AS iban, company_name
FROM payments p JOIN merged c ON c.id = p.company_id
JOIN credit_cards k ON k.id = p.credit_card_id AND length(k.id) <= 20
LEFT JOIN users USING (user_id)
WHERE p.user_id IS NOT NULL
UNION ALL BY NAME
-- The mean is taken in integers; adding 0.0005005 rounds it to 6 decimals and then to 3.
SELECT 'marketing' AS view_name, company_name, phone AS phone_number, country,
       sign(sum(amount)) * (((abs(sum(amount)) * 10000000)::HUGEINT // nullif(count(amount), 0) + 5005) // 10000) / 1000
           AS average
FROM payments p JOIN merged c ON c.id = p.company_id
WHERE declined = 0
GROUP BY company_id, company_name, phone, country
