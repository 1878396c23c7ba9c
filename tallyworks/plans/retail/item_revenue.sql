-- Each sold item's exact revenue before promotions.
SELECT item_id, coalesce(sum(total_price), 0) AS revenue
FROM purchases
WHERE item_id IS NOT NULL
GROUP BY item_id
