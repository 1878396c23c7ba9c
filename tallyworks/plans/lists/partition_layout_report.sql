WITH slots AS (
    SELECT unnest(['hashed', 'gathered']) AS stage, range::INTEGER AS partition_id FROM range(4)
)
SELECT stage, partition_id,
       coalesce(if(stage = 'hashed', sum(k.row_count), count(k.row_count)), 0)::BIGINT
           AS record_count,
       count(k.row_count) AS key_count,
       coalesce(sum(k.value_count), 0)::BIGINT AS value_count,
       coalesce(sum(k.value_sum), 0)::BIGINT AS value_sum,
       coalesce(max(k.value_count), 0) AS largest_key_values
FROM slots LEFT JOIN ({{key_partitions}}) AS k USING (partition_id)
GROUP BY stage, partition_id
