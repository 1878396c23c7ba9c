SELECT item_id, count(*) AS line_count, coalesce(sum(total_price), 0)::DOUBLE AS revenue,
       min(txn_date) AS first_day, max(txn_date) AS last_day
FROM purchases ANTI JOIN products ON product_id = item_id
GROUP BY item_id
