SELECT txn_date, item_id, count(*) AS line_count, coalesce(sum(items_num), 0)::BIGINT AS units,
       coalesce(sum(total_price), 0)::DOUBLE AS revenue
FROM (
    SELECT * FROM purchases
    UNION ALL BY NAME
    SELECT * FROM ({{parsed_purchase_lines}}) WHERE reason IS NULL
)
GROUP BY txn_date, item_id
