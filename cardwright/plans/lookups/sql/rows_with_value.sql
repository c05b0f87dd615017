SELECT * FROM companies WHERE country = 'Germany'
