-- The purchases after the standard promotions, with exact prices.
SELECT * REPLACE (total_price::DECIMAL(30, 2) * if(item_id = 25 AND items_num >= 2, 0.95, 1)
                  AS total_price),
       if(item_id = 25 AND items_num >= 2, 'discounted', 'regular') AS line_kind
FROM purchases
UNION ALL
SELECT * REPLACE (70 AS item_id, 1 AS items_num, 0 AS total_price), 'bonus'
FROM purchases AS p
WHERE p.item_id = 81 AND p.items_num >= 5
