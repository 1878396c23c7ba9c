WITH RECURSIVE members AS ({{basket_items}}),
links AS MATERIALIZED (
    SELECT a.item_id AS source, b.item_id AS target,
           count(*) / sum(count(*)) OVER (PARTITION BY a.item_id) AS share
    FROM members AS a JOIN members AS b ON a.basket = b.basket AND a.item_id <> b.item_id
    GROUP BY a.item_id, b.item_id
), items AS MATERIALIZED (
    SELECT source AS item_id, count(*) AS neighbours FROM links GROUP BY source
), scores AS (
    SELECT 0 AS iteration, item_id, 1 / (SELECT count(*) FROM items) AS score FROM items
    UNION ALL
    SELECT iteration + 1, target, 0.15 / (SELECT count(*) FROM items) + 0.85 * sum(score * share)
    FROM scores JOIN links ON item_id = source
    WHERE iteration < 20
    GROUP BY iteration, target
)
SELECT item_id, neighbours, score FROM items JOIN scores USING (item_id) WHERE iteration = 20
