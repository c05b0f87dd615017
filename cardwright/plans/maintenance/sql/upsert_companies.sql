WITH latest AS (
    SELECT * FROM company_feed
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq_no DESC) = 1
)
SELECT f.* EXCLUDE (seq_no),
       CASE WHEN c.id IS NULL THEN 'inserted'
            WHEN f.company_name IS DISTINCT FROM c.company_name OR f.phone IS DISTINCT FROM c.phone
                 OR f.country IS DISTINCT FROM c.country OR f.website IS DISTINCT FROM c.website THEN 'updated'
            ELSE 'unchanged' END AS action
FROM latest f LEFT JOIN companies c ON c.id = f.id
UNION ALL
SELECT *, 'unchanged' FROM companies ANTI JOIN latest USING (id)
