WITH spends AS (
    SELECT item_id, customer_id, coalesce(sum(total_price), 0) AS amount, count(*) AS line_count
    FROM purchases
    WHERE item_id IS NOT NULL AND customer_id IS NOT NULL
    GROUP BY ALL
)
SELECT item_id,
       (row_number() OVER (PARTITION BY item_id ORDER BY amount DESC, customer_id))::INTEGER
           AS place,
       customer_id, amount::DOUBLE AS spend, line_count
FROM spends
QUALIFY place <= 3
