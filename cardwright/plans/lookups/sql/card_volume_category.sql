SELECT credit_card_id, count(*) AS transactions_num,
       if(count(*) > 400, 'More than 400', 'Less than 400') AS transaction_category
FROM payments
GROUP BY ALL
