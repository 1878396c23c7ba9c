SELECT grouping(week_start, item_id, line_kind)::INTEGER AS rolled_up, week_start, item_id,
       line_kind, count(*) AS line_count, count(DISTINCT customer_id) AS buyers,
       coalesce(sum(items_num), 0)::BIGINT AS units,
       coalesce(sum(total_price), 0)::DOUBLE AS revenue
FROM (SELECT *, date_trunc('week', txn_date)::DATE AS week_start FROM ({{effective_transactions}}))
GROUP BY CUBE (week_start, item_id, line_kind)
HAVING count(*) > 0
