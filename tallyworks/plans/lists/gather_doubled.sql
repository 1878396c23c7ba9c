SELECT pair_key,
       coalesce(list(pair_value::BIGINT * 2 ORDER BY pair_value) FILTER (pair_value IS NOT NULL),
                []) AS doubled_values
FROM int_pairs
GROUP BY pair_key
