WITH purchases AS (SELECT * FROM ({{parsed_purchase_lines}}) WHERE reason IS NULL)
SELECT line_id, line_kind = 'bonus' AS is_bonus, txn_date, customer_id, item_id, items_num,
       total_price::DOUBLE AS total_price
FROM ({{effective_transactions}})
