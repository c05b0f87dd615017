WITH legs AS (
    SELECT id, lag(id) OVER card AS previous_id, credit_card_id,
           pow(sin(radians(lat - lag(lat) OVER card) / 2), 2) + cos(radians(lat)) * cos(radians(lag(lat) OVER card))
               * pow(sin(radians(longitude - lag(longitude) OVER card) / 2), 2) AS haversine,
           (epoch_us(paid_at) - epoch_us(lag(paid_at) OVER card)) / 1e6 AS gap_seconds
    FROM payments
    WHERE credit_card_id IS NOT NULL AND paid_at IS NOT NULL
      AND abs(lat) <= 90 AND abs(longitude) <= 180 AND NOT (lat = 0 AND longitude = 0)
    WINDOW card AS (PARTITION BY credit_card_id ORDER BY paid_at, id)
)
SELECT id, previous_id, credit_card_id, 2 * 6371 * asin(sqrt(least(haversine, 1))) AS distance_km, gap_seconds
FROM legs
WHERE previous_id IS NOT NULL AND distance_km > 100 AND distance_km > gap_seconds * 900 / 3600
