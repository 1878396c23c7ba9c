WITH lists AS (
    SELECT coalesce((pair_key % 4 + 4) % 4, 0)::INTEGER AS partition_id, pair_key,
           coalesce(list_sort(list(pair_value) FILTER (pair_value IS NOT NULL)), []) AS value_list
    FROM int_pairs
    GROUP BY pair_key
)
SELECT partition_id, pair_key, value_list
FROM (SELECT range::INTEGER AS partition_id FROM range(4)) LEFT JOIN lists USING (partition_id)
