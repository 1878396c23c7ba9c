WITH keys AS (
    SELECT pair_key, coalesce(sum(pair_value), 0)::BIGINT AS sum_from_zero,
           list(coalesce(pair_value, 1)) AS factors
    FROM int_pairs
    GROUP BY pair_key
)
SELECT pair_key, sum_from_zero, 0::BIGINT AS product_from_zero,
       {{product_of_factors}} AS product_from_one
FROM keys
