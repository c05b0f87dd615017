SELECT * FROM companies c ANTI JOIN payments p ON p.company_id = c.id
