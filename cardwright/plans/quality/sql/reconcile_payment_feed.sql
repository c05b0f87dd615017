WITH latest AS (
    SELECT * FROM payment_feed
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq_no DESC) = 1
), compared AS (
    SELECT f.id, p.id IS NULL AS is_new, (f.amount - p.amount)::DOUBLE AS amount_change, concat_ws(',',
               if(f.credit_card_id IS DISTINCT FROM p.credit_card_id, 'credit_card_id', NULL),
               if(f.company_id IS DISTINCT FROM p.company_id, 'company_id', NULL),
               if(f.user_id IS DISTINCT FROM p.user_id, 'user_id', NULL),
               if(f.lat IS DISTINCT FROM p.lat, 'lat', NULL),
               if(f.longitude IS DISTINCT FROM p.longitude, 'longitude', NULL),
               if(f.paid_at IS DISTINCT FROM p.paid_at, 'paid_at', NULL),
               if(f.amount IS DISTINCT FROM p.amount, 'amount', NULL),
               if(f.declined IS DISTINCT FROM p.declined, 'declined', NULL)) AS differing
    FROM latest f LEFT JOIN payments p ON p.id = f.id
)
SELECT id, versions, deliveries,
       CASE WHEN is_new THEN 'new' WHEN differing = '' THEN 'same' ELSE 'changed' END AS status,
       CASE WHEN status = 'changed' THEN differing END AS changed_columns, amount_change
FROM compared
JOIN (SELECT id, count(DISTINCT seq_no) AS versions, count(*) AS deliveries FROM payment_feed GROUP BY id) USING (id)
