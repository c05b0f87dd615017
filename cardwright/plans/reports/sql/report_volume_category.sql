SELECT company_name, count(*) AS transactions_num,
       if(count(*) > 400, 'More than 400', 'Less than 400') AS transaction_category
FROM payments p JOIN companies c ON c.id = p.company_id
GROUP BY ALL
