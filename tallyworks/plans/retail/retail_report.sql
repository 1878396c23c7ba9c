WITH purchases AS (SELECT * FROM ({{parsed_purchase_lines}}) WHERE reason IS NULL),
     products AS (SELECT * FROM ({{parsed_product_lines}}) WHERE reason IS NULL)
SELECT 'transactions' AS section, NULL::BIGINT AS subject_id, NULL::VARCHAR AS product_name,
       line_count AS n, NULL::DOUBLE AS amount
FROM ({{promo_bonus_count}})
UNION ALL
SELECT 'most_transactions', customer_id, NULL, line_count, NULL
FROM ({{top_customer_by_transactions}})
UNION ALL
SELECT 'highest_spend', customer_id, NULL, NULL, spend FROM ({{top_customer_by_spend}})
UNION ALL
SELECT 'product_revenue', product_id, product_name, place, revenue FROM ({{product_revenue_top10}})
UNION ALL
SELECT 'not_sold', product_id, product_name, NULL, NULL
FROM products ANTI JOIN purchases ON product_id = item_id
