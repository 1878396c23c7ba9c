SELECT txn_date, txn_time, customer_id, item_id, items_num, total_price::DOUBLE AS total_price,
       line_kind
FROM ({{effective_transactions}})
