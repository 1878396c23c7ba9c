SELECT customer_id, txn_date, item_id, count(*) AS line_count, sum(items_num)::BIGINT AS units,
       coalesce(sum(total_price), 0)::DOUBLE AS price_sum
FROM purchases
WHERE item_id IN (25, 81)
  AND customer_id IS NOT NULL AND txn_date IS NOT NULL AND items_num IS NOT NULL
GROUP BY customer_id, txn_date, item_id
HAVING sum(items_num) >= if(item_id = 25, 2, 5) AND max(items_num) < if(item_id = 25, 2, 5)
