WITH RECURSIVE members AS ({{basket_items}}),
total AS (SELECT max(basket) AS n FROM members),
sets AS (
    SELECT basket, [item_id] AS items FROM members
    UNION ALL
    SELECT sets.basket, list_append(items, item_id)
    FROM sets JOIN members ON sets.basket = members.basket AND item_id > items[-1]
    WHERE len(items) < 4
    QUALIFY count(*) OVER (PARTITION BY items, item_id)
            >= (SELECT greatest(5, (n + 1999) // 2000) FROM total)
)
SELECT array_to_string(items, ',') AS item_ids, len(items)::INTEGER AS set_size,
       count(*) AS baskets, count(*) / (SELECT n FROM total) AS support
FROM sets
WHERE len(items) > 1
GROUP BY items
