WITH latest AS (
    SELECT * FROM company_feed
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq_no DESC) = 1
)
SELECT * FROM companies
UNION ALL BY NAME
SELECT id, company_name FROM latest ANTI JOIN companies USING (id)
