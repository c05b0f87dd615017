WITH instants AS (
    SELECT credit_card_id, paid_at, count(DISTINCT id) AS events,
           paid_at > lag(paid_at) OVER (PARTITION BY credit_card_id ORDER BY paid_at) + INTERVAL 30 MINUTES AS opens
    FROM payment_feed
    WHERE credit_card_id IS NOT NULL AND id IS NOT NULL AND paid_at IS NOT NULL
    GROUP BY credit_card_id, paid_at
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY credit_card_id ORDER BY paid_at) AS session_no FROM instants
)
SELECT credit_card_id, min(paid_at) AS session_start, max(paid_at) AS session_end, sum(events)::BIGINT AS event_count
FROM numbered
GROUP BY credit_card_id, session_no
