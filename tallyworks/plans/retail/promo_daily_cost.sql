WITH lines AS (
    SELECT *, item_id = 25 AND items_num >= 2 AS discounted, item_id = 81 AND items_num >= 5 AS gift
    FROM purchases
), days AS (
    SELECT txn_date, count(*) FILTER (discounted) AS discounted_lines,
           coalesce(sum(total_price) FILTER (discounted), 0) * 0.05 AS discount,
           count(*) FILTER (gift) AS bonus_lines,
           count(DISTINCT customer_id) FILTER (discounted OR gift) AS rewarded_customers,
           coalesce(sum(total_price), 0) AS gross
    FROM lines
    GROUP BY txn_date
)
SELECT txn_date, discounted_lines, discount::DOUBLE AS discount_amount, bonus_lines,
       rewarded_customers, (gross - discount)::DOUBLE AS net_revenue
FROM days
