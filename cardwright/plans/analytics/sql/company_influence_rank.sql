WITH RECURSIVE links AS (
    SELECT 'u' || user_id AS payer, 'c' || company_id AS seller, count(*) AS weight
    FROM payments p JOIN companies c ON c.id = p.company_id
    WHERE declined = 0 AND user_id IS NOT NULL
    GROUP BY ALL
), edges AS (
    SELECT source, target, weight / sum(weight) OVER (PARTITION BY source) AS share
    FROM (SELECT payer AS source, seller AS target, weight FROM links UNION ALL SELECT seller, payer, weight FROM links)
), nodes AS (
    SELECT source AS node, count(*) AS neighbours, 1 / count(*) OVER () AS even FROM edges GROUP BY source
), scores (iteration, node, score) AS (
    SELECT 0, node, even FROM nodes
    UNION ALL
    SELECT iteration + 1, target, 0.15 * any_value(even) + 0.85 * sum(score * share)
    FROM scores JOIN nodes USING (node) JOIN edges ON source = node
    WHERE iteration < 20
    GROUP BY iteration, target
)
SELECT node[2:] AS company_id, score, neighbours AS user_count
FROM scores JOIN nodes USING (node)
WHERE iteration = 20 AND starts_with(node, 'c')
