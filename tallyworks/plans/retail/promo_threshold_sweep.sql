SELECT item_id, min_items::INTEGER AS min_items,
       count(*) FILTER (items_num >= min_items) AS qualifying_lines,
       count(DISTINCT customer_id) FILTER (items_num >= min_items) AS customers,
       (coalesce(sum(total_price) FILTER (items_num >= min_items), 0) * 0.05)::DOUBLE
           AS discount_cost
FROM (SELECT *, unnest(range(1, 11)) AS min_items FROM purchases WHERE item_id IS NOT NULL)
GROUP BY item_id, min_items
