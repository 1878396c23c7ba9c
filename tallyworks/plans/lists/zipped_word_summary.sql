WITH words AS (
    SELECT word, count(*) AS pair_count,
           coalesce(list(num ORDER BY num) FILTER (num IS NOT NULL), []) AS factors
    FROM ({{positional_zip}})
    GROUP BY word
)
SELECT word, row_number() OVER (ORDER BY word NULLS LAST) AS place, pair_count,
       {{product_of_factors}} AS product,
       [f::BIGINT * 2 FOR f IN factors] AS doubled_values
FROM words
