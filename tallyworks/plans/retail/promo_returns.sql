WITH returns AS (
    SELECT customer_id, item_id, txn_date AS return_day, -sum(items_num)::BIGINT AS returned_units
    FROM purchases
    WHERE items_num < 0
    GROUP BY ALL
)
SELECT returns.*, count(*) AS rewarded_lines, max(txn_date) AS last_reward_day
FROM returns JOIN purchases USING (customer_id, item_id)
WHERE (item_id = 25 AND items_num >= 2 OR item_id = 81 AND items_num >= 5)
  AND txn_date BETWEEN return_day - 14 AND return_day
GROUP BY ALL
