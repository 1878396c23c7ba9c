SELECT pair_key, row_count, row_count / sum(row_count) OVER () AS table_share, partition_id,
       row_count / sum(row_count) OVER (PARTITION BY partition_id) AS partition_share
FROM ({{key_partitions}})
QUALIFY row_count * 100 >= sum(row_count) OVER ()
