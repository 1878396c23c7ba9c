WITH calendar AS (
    SELECT product_id,
           unnest((SELECT generate_series(min(txn_date), max(txn_date), INTERVAL 1 DAY)
                   FROM purchases))::DATE AS day
    FROM (SELECT DISTINCT product_id FROM products)
), unsold AS (
    SELECT *, day - (row_number() OVER (PARTITION BY product_id ORDER BY day))::INTEGER AS run
    FROM calendar ANTI JOIN purchases ON product_id = item_id AND day = txn_date
), runs AS (
    SELECT product_id, count(*) AS length, min(day) AS first_day, max(day) AS last_day
    FROM unsold
    GROUP BY product_id, run
)
SELECT product_id,
       (SELECT count(DISTINCT txn_date) FROM purchases WHERE item_id = p.product_id)::INTEGER
           AS days_sold,
       coalesce(max(length), 0)::INTEGER AS longest_unsold,
       first(first_day ORDER BY length DESC, first_day) AS longest_start,
       coalesce(max(length) FILTER (last_day = (SELECT max(txn_date) FROM purchases)), 0)::INTEGER
           AS current_unsold
FROM (SELECT DISTINCT product_id FROM products) AS p LEFT JOIN runs USING (product_id)
GROUP BY product_id
