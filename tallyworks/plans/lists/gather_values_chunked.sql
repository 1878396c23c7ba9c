WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY pair_key ORDER BY pair_value NULLS LAST) AS n
    FROM int_pairs
)
SELECT pair_key, (n - 1) // 500 + 1 AS chunk_no, list(pair_value ORDER BY n) AS value_list
FROM numbered
GROUP BY ALL
