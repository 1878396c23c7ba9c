-- Each key's figures and the one of four partitions that it belongs to.
SELECT pair_key, coalesce((pair_key % 4 + 4) % 4, 0)::INTEGER AS partition_id,
       count(*) AS row_count, count(pair_value) AS value_count, sum(pair_value) AS value_sum
FROM int_pairs
GROUP BY pair_key
