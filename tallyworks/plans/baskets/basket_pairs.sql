WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS baskets FROM ({{basket_items}})
)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS together,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) * (SELECT max(basket) FROM members) / (a.baskets * b.baskets) AS lift
FROM members AS a JOIN members AS b ON a.basket = b.basket AND a.item_id < b.item_id
GROUP BY a.item_id, b.item_id, a.baskets, b.baskets
HAVING count(*) >= 3
