SELECT country, company_name, phone FROM companies ORDER BY country NULLS FIRST, company_name NULLS FIRST, id
