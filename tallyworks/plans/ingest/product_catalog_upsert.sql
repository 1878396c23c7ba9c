WITH latest AS (
    SELECT * FROM ({{parsed_product_lines}})
    WHERE reason IS NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY product_id)
)
SELECT n.product_id, n.product_name, n.total_value::DOUBLE AS total_value, n.items_num,
       CASE WHEN count(p.product_id) = 0 THEN 'inserted'
            WHEN count(*) = 1 AND bool_and(p.product_name IS NOT DISTINCT FROM n.product_name
                                           AND p.total_value IS NOT DISTINCT FROM n.total_value
                                           AND p.items_num IS NOT DISTINCT FROM n.items_num)
            THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM latest AS n LEFT JOIN products AS p ON p.product_id = n.product_id
GROUP BY n.product_id, n.product_name, n.total_value, n.items_num
UNION ALL
SELECT product_id, product_name, total_value::DOUBLE, items_num, 'kept'
FROM products ANTI JOIN latest USING (product_id)
