WITH latest AS (
    SELECT * FROM payment_feed
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq_no DESC) = 1
)
SELECT paid_at::DATE AS date, count(*) AS payment_count, sum(amount)::DOUBLE AS total_sales,
       count(*) FILTER (received_at > paid_at + INTERVAL 24 HOURS) AS late_count
FROM latest
GROUP BY ALL
