SELECT txn_date, product_id, product_name, count(*) AS line_count,
       coalesce(sum(total_price), 0)::DOUBLE AS revenue
FROM purchases
JOIN (SELECT product_id, min(product_name) AS product_name FROM products GROUP BY product_id)
  ON product_id = item_id
WHERE txn_date IS NOT NULL
GROUP BY ALL
