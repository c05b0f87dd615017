SELECT country FROM companies c SEMI JOIN payments p ON p.company_id = c.id GROUP BY country
