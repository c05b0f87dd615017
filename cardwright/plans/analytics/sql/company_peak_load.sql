WITH spans AS (
    SELECT company_id, count(*) OVER (PARTITION BY company_id) AS payment_count,
           count(*) OVER (PARTITION BY company_id ORDER BY epoch_us(paid_at)
                          RANGE BETWEEN CURRENT ROW AND 86399999999 FOLLOWING) AS peak_count,
           paid_at AS peak_start
    FROM payments
    WHERE company_id IS NOT NULL AND paid_at IS NOT NULL
)
SELECT * FROM spans QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY peak_count DESC, peak_start) = 1
