SELECT * FROM companies
UNION ALL
SELECT * EXCLUDE (seq_no) FROM company_feed ANTI JOIN companies USING (id)
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq_no) = 1
