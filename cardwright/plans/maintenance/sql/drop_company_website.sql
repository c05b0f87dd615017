SELECT * EXCLUDE (website) FROM companies
