SELECT id AS company_id, company_name, phone AS phone_number, country FROM companies
