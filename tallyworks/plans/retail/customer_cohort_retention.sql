WITH lines AS (
    SELECT *, min(txn_date) OVER (PARTITION BY customer_id) AS first_day
    FROM purchases
    WHERE customer_id IS NOT NULL AND txn_date IS NOT NULL
), members AS (
    SELECT customer_id, date_trunc('week', min(txn_date))::DATE AS cohort_week,
           count(*) FILTER (item_id = 25 AND items_num >= 2 OR item_id = 81 AND items_num >= 5) > 0
               AS rewarded
    FROM lines
    WHERE txn_date = first_day
    GROUP BY customer_id
), cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week, rewarded) AS cohort_size FROM members
)
SELECT cohort_week, rewarded, ((txn_date - cohort_week) // 7)::INTEGER AS weeks_later,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       count(DISTINCT customer_id) / cohort_size AS retention
FROM lines JOIN cohorts USING (customer_id)
GROUP BY cohort_week, rewarded, weeks_later, cohort_size
