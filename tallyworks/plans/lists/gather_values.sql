SELECT pair_key, list(pair_value ORDER BY pair_value NULLS LAST) AS value_list
FROM int_pairs
GROUP BY pair_key
