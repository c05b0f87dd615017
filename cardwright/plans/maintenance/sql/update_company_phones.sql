WITH latest AS (
    SELECT * FROM company_feed
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq_no DESC) = 1
)
SELECT c.* REPLACE (if(f.id IS NULL, c.phone, f.phone) AS phone)
FROM companies c LEFT JOIN latest f ON f.id = c.id
