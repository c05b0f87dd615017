SELECT c.*
FROM companies c JOIN companies rival ON rival.company_name = 'Non Institute' AND rival.country = c.country
