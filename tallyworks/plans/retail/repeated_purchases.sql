SELECT txn_date, txn_time, customer_id, item_id, items_num, p.total_price::DOUBLE AS total_price,
       count(*) AS copies, min(file_day) AS first_file_day, max(file_day) AS last_file_day,
       (p.total_price::DECIMAL(38, 2) * (count(*) - 1))::DOUBLE AS excess_revenue
FROM purchases AS p
GROUP BY txn_date, txn_time, customer_id, item_id, items_num, p.total_price
HAVING count(*) > 1
