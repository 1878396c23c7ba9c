SELECT pair_key, count(*) AS row_count, count(pair_value) AS value_count,
       sum(pair_value)::BIGINT AS value_sum, min(pair_value) AS value_min,
       max(pair_value) AS value_max, avg(pair_value) AS value_mean
FROM int_pairs
GROUP BY pair_key
