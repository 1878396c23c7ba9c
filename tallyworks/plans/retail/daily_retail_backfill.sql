WITH customers AS (
    SELECT txn_date, customer_id, count(*) AS n, coalesce(sum(total_price), 0) AS spend
    FROM ({{effective_transactions}})
    WHERE txn_date IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT txn_date, sum(n)::BIGINT AS line_count,
           first(customer_id ORDER BY n DESC, customer_id) FILTER (customer_id IS NOT NULL)
               AS busiest_customer,
           max(n) FILTER (customer_id IS NOT NULL) AS busiest_lines,
           first(customer_id ORDER BY spend DESC, customer_id) FILTER (customer_id IS NOT NULL)
               AS top_spender,
           (max(spend) FILTER (customer_id IS NOT NULL))::DOUBLE AS top_spend
    FROM customers
    GROUP BY txn_date
), sold AS (
    SELECT txn_date, count(*) AS n
    FROM (SELECT DISTINCT txn_date, item_id FROM purchases) JOIN products ON product_id = item_id
    GROUP BY txn_date
)
SELECT days.*, (SELECT count(*) FROM products) - coalesce(sold.n, 0) AS unsold_products
FROM days LEFT JOIN sold USING (txn_date)
