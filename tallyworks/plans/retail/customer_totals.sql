-- Each known customer's figures after the standard promotions, with an exact spend.
SELECT customer_id, count(*) AS line_count, coalesce(sum(total_price), 0) AS spend,
       max(txn_date) AS last_day
FROM ({{effective_transactions}})
WHERE customer_id IS NOT NULL
GROUP BY customer_id
