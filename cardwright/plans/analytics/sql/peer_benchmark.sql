-- The mean is taken in integers; adding 0.0005005 rounds it to 6 decimals and then to 3.
WITH own AS (
    SELECT c.id AS company_id, country, count(amount) AS payment_count, coalesce(sum(amount), 0) AS total
    FROM companies c LEFT JOIN payments p ON p.company_id = c.id AND declined = 0
    WHERE country IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *, count(*) OVER peers - 1 AS peer_count, sum(total) OVER peers - total AS peer_total,
           sum(payment_count) OVER peers - payment_count AS peer_payments
    FROM own
    WINDOW peers AS (PARTITION BY country)
)
SELECT company_id, country, payment_count, total::DOUBLE AS total_sales, peer_count,
       sign(peer_total) * (((abs(peer_total) * 10000000)::HUGEINT // nullif(peer_payments, 0) + 5005) // 10000) / 1000
           AS peer_average,
       rank() OVER (PARTITION BY country ORDER BY total DESC) AS country_rank
FROM compared
