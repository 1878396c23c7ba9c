WITH gathered AS (
    SELECT if(grouping(item_id) = 1, 'all', 'customer_item') AS scope, customer_id, item_id,
           list(abs(items_num::BIGINT)) FILTER (items_num <> 0) AS quantities
    FROM purchases
    GROUP BY GROUPING SETS ((customer_id, item_id), ())
)
SELECT scope, customer_id, item_id, coalesce(len(quantities), 0) AS value_count,
       list_reduce(quantities, lambda a, b: gcd(a, b)) AS common_divisor,
       list_reduce(list_prepend(1, quantities), lambda a, b: a * b % 1000000007) AS product_mod
FROM gathered
