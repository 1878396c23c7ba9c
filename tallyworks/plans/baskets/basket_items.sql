-- The distinct items of each numbered basket.
SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, txn_date, txn_time) AS basket, item_id
FROM purchases
WHERE customer_id IS NOT NULL AND txn_date IS NOT NULL AND txn_time IS NOT NULL
  AND item_id IS NOT NULL
