WITH indexed AS (
    SELECT *, row_number() OVER (ORDER BY pos) - 1 AS i FROM number_list
), cuts AS (
    SELECT range::INTEGER AS partition_id,
           range * (SELECT count(*) FROM number_list) // 12 AS low,
           (range + 1) * (SELECT count(*) FROM number_list) // 12 AS high
    FROM range(12)
)
SELECT partition_id, count(pos) AS row_count, min(pos) AS first_pos, max(pos) AS last_pos,
       coalesce(sum(num), 0)::BIGINT AS num_sum
FROM cuts LEFT JOIN indexed ON i >= low AND i < high
GROUP BY partition_id
