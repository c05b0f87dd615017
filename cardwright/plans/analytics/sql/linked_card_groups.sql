WITH RECURSIVE links AS (
    SELECT id, 'i' || iban AS link FROM credit_cards
    UNION
    SELECT k.id, 'u' || user_id FROM payments p JOIN credit_cards k ON k.id = p.credit_card_id WHERE user_id IS NOT NULL
), labels (id, group_id) USING KEY (id) AS (
    SELECT id, id FROM credit_cards
    UNION ALL
    SELECT b.id, min(offers.group_id)
    FROM (SELECT link, min(group_id) AS group_id FROM labels JOIN links USING (id) GROUP BY link) offers
    JOIN links b USING (link)
    JOIN recurring.labels known ON known.id = b.id
    WHERE offers.group_id < known.group_id
    GROUP BY b.id
)
SELECT id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM labels
