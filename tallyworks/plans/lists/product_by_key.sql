WITH keys AS (
    SELECT pair_key, list(pair_value) FILTER (pair_value IS NOT NULL) AS factors,
           product(sign(pair_value))::INTEGER AS product_sign,
           sum(log10(nullif(abs(pair_value::DOUBLE), 0))) AS log_sum
    FROM int_pairs
    GROUP BY pair_key
)
SELECT pair_key, {{product_of_factors}} AS product, product_sign,
       CASE WHEN product_sign <> 0 THEN log_sum END AS log10_magnitude
FROM keys
