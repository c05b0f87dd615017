SELECT credit_card_id, window_start, count(DISTINCT id) AS payment_count
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTES, paid_at) - to_minutes(unnest([0, 5])) AS window_start
    FROM payment_feed
    WHERE credit_card_id IS NOT NULL AND received_at <= paid_at + INTERVAL 24 HOURS
)
GROUP BY ALL
HAVING count(DISTINCT id) >= 4
