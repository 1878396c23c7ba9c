WITH customers AS (
    SELECT customer_id, (max(max(txn_date)) OVER () - max(txn_date))::INTEGER AS recency_days,
           count(*) AS line_count, coalesce(sum(total_price), 0) AS amount, count(*) OVER () AS n
    FROM purchases
    WHERE customer_id IS NOT NULL AND txn_date IS NOT NULL
    GROUP BY customer_id
)
SELECT customer_id, recency_days, line_count, amount::DOUBLE AS spend,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY line_count) - 1) // n)::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY amount) - 1) // n)::INTEGER AS spend_score
FROM customers
