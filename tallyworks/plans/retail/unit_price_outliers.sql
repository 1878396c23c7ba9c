WITH sales AS (
    SELECT *, ((total_price::DECIMAL(38, 2) * 200)::HUGEINT + items_num) // (2::BIGINT * items_num)
                  AS cents
    FROM purchases
    WHERE item_id IS NOT NULL AND items_num > 0 AND total_price >= 0
), medians AS (
    SELECT item_id, list(cents ORDER BY cents)[(count(*) + 1) // 2] AS median_cents
    FROM sales
    GROUP BY item_id
)
SELECT txn_date, customer_id, item_id, items_num, cents / 100 AS unit_price,
       median_cents / 100 AS median_price
FROM sales JOIN medians USING (item_id)
WHERE cents > 10 * median_cents OR 10 * cents < median_cents
