SELECT product_id, product_name, total_value::DOUBLE AS total_value, products.items_num
FROM products
ANTI JOIN (SELECT item_id FROM purchases WHERE txn_date = (SELECT max(txn_date) FROM purchases))
ON product_id = item_id
