WITH users AS (
    SELECT try_cast(id AS BIGINT) AS id FROM cardholders WHERE regexp_full_match(id, '[0-9]{1,18}')
), judged AS (
    SELECT * REPLACE (amount::DOUBLE AS amount), concat_ws(',',
        if(company_id IS NOT NULL AND company_id NOT IN (SELECT id FROM companies), 'company_transaction', NULL),
        if(credit_card_id IS NOT NULL AND credit_card_id NOT IN (SELECT id FROM credit_cards),
           'card_transaction', NULL),
        if(user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users), 'user_transaction', NULL)) AS reason
    FROM payments
)
SELECT * FROM judged WHERE reason != ''
