SELECT p.* REPLACE (amount::DOUBLE AS amount)
FROM payments p JOIN companies c ON c.id = p.company_id
JOIN companies rival ON rival.company_name = 'Non Institute' AND rival.country = c.country
WHERE c.company_name != rival.company_name
