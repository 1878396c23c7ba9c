SELECT customer_id, count(*) AS line_count, count(DISTINCT item_id) AS distinct_items,
       min(total_price)::DOUBLE AS min_price, max(total_price)::DOUBLE AS max_price,
       sum(total_price)::DOUBLE AS price_sum, avg(total_price)::DOUBLE AS mean_price,
       min(txn_date) AS first_day, max(txn_date) AS last_day
FROM purchases
GROUP BY customer_id
