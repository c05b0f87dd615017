-- The mean is taken in integers; adding 0.0005005 rounds it to 6 decimals and then to 3.
SELECT 'report_selling_countries' AS report, count(*) AS row_count, NULL::DOUBLE AS total FROM (
    SELECT country FROM companies c SEMI JOIN payments p ON p.company_id = c.id GROUP BY country
)
UNION ALL
SELECT 'report_selling_country_count', count(*), sum(country_num::DECIMAL(24, 3))::DOUBLE FROM (
    SELECT count(country) AS country_num
    FROM (SELECT country FROM companies c SEMI JOIN payments p ON p.company_id = c.id GROUP BY country)
)
UNION ALL
SELECT 'report_top_avg_company', count(*), sum(average_sale::DECIMAL(24, 3))::DOUBLE FROM (
    SELECT company_name, company_id,
           sign(sum(amount))
               * (((abs(sum(amount)) * 10000000)::HUGEINT // nullif(count(amount), 0) + 5005) // 10000) / 1000
               AS average_sale
    FROM payments p JOIN companies c ON c.id = p.company_id
    GROUP BY ALL
    ORDER BY average_sale DESC NULLS LAST, company_id
    LIMIT 1
)
UNION ALL
SELECT 'report_country_transactions', count(*), sum(amount::DECIMAL(24, 3))::DOUBLE FROM (
    SELECT p.* REPLACE (amount::DOUBLE AS amount)
    FROM payments p JOIN companies c ON c.id = p.company_id
    WHERE country = 'Germany'
)
UNION ALL
SELECT 'report_above_avg_companies', count(*), NULL::DOUBLE FROM (
    WITH bar AS (
        SELECT sign(sum(amount)) * (((abs(sum(amount)) * 10000000)::HUGEINT // nullif(count(amount), 0) + 5) // 10)
                   AS millionths
        FROM payments
    )
    SELECT c.*
    FROM payments p JOIN companies c ON c.id = p.company_id
    GROUP BY ALL
    HAVING max(amount)::DECIMAL(38, 2) * 1000000 > (SELECT millionths FROM bar)
)
UNION ALL
SELECT 'report_inactive_companies', count(*), NULL::DOUBLE FROM (
    SELECT * FROM companies c ANTI JOIN payments p ON p.company_id = c.id
)
UNION ALL
SELECT 'report_top_days', count(*), sum(total_sales::DECIMAL(24, 3))::DOUBLE FROM (
    SELECT paid_at::DATE AS date, sum(amount)::DOUBLE AS total_sales
    FROM payments
    GROUP BY ALL
    ORDER BY total_sales DESC NULLS LAST, date NULLS FIRST
    LIMIT 5
)
UNION ALL
SELECT 'report_top_company_days', count(*), sum(total_sales::DECIMAL(24, 3))::DOUBLE FROM (
    SELECT company_name, paid_at::DATE AS date, sum(amount)::DOUBLE AS total_sales
    FROM payments p JOIN companies c ON c.id = p.company_id
    WHERE declined = 0
    GROUP BY company_name, date
    HAVING total_sales IS NOT NULL AND date IS NOT NULL
    ORDER BY total_sales DESC, company_name NULLS FIRST, date
    LIMIT 5
)
UNION ALL
SELECT 'report_avg_by_country', count(*), sum(average::DECIMAL(24, 3))::DOUBLE FROM (
    SELECT country,
           sign(sum(amount))
               * (((abs(sum(amount)) * 10000000)::HUGEINT // nullif(count(amount), 0) + 5005) // 10000) / 1000
               AS average
    FROM payments p JOIN companies c ON c.id = p.company_id
    GROUP BY ALL
)
UNION ALL
SELECT 'report_peers_join', count(*), sum(amount::DECIMAL(24, 3))::DOUBLE FROM (
    SELECT p.* REPLACE (amount::DOUBLE AS amount)
    FROM payments p JOIN companies c ON c.id = p.company_id
    JOIN companies rival ON rival.company_name = 'Non Institute' AND rival.country = c.country
    WHERE c.company_name != rival.company_name
)
UNION ALL
SELECT 'report_peers_subquery', count(*), sum(amount::DECIMAL(24, 3))::DOUBLE FROM (
    SELECT p.* REPLACE (amount::DOUBLE AS amount)
    FROM payments p JOIN companies c ON c.id = p.company_id
    JOIN companies rival ON rival.company_name = 'Non Institute' AND rival.country = c.country
    WHERE c.id != rival.id
)
UNION ALL
SELECT 'report_amount_on_dates', count(*), sum(amount::DECIMAL(24, 3))::DOUBLE FROM (
    SELECT company_name, phone AS phone_number, country, paid_at::DATE AS date, amount::DOUBLE AS amount
    FROM payments p JOIN companies c ON c.id = p.company_id
    WHERE p.amount >= 350 AND p.amount <= 400 AND date IN (DATE '2015-04-29', DATE '2018-07-20', DATE '2024-03-13')
)
UNION ALL
SELECT 'report_volume_category', count(*), sum(transactions_num::DECIMAL(24, 3))::DOUBLE FROM (
    SELECT company_name, count(*) AS transactions_num,
           if(count(*) > 400, 'More than 400', 'Less than 400') AS transaction_category
    FROM payments p JOIN companies c ON c.id = p.company_id
    GROUP BY ALL
)
