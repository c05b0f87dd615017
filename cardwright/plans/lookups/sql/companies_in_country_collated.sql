SELECT * FROM companies WHERE lower(strip_accents(country)) = 'germany'
