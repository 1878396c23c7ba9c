SELECT pair_key, count(pair_value) AS value_count,
       count(*) FILTER (pair_value % 2 = 0) AS even_count,
       list_sort(list_distinct(list(pair_value)), 'DESC')[:3] AS largest_values
FROM int_pairs
GROUP BY pair_key
