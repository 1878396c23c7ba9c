SELECT line_id, file_name, txn_date, txn_time, customer_id, item_id, items_num,
       total_price::DOUBLE AS total_price
FROM ({{parsed_purchase_lines}})
WHERE reason IS NULL
