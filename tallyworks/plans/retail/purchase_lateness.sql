SELECT (file_day - txn_date)::INTEGER AS days_late, count(*) AS line_count,
       coalesce(sum(total_price), 0)::DOUBLE AS revenue,
       sum(count(*)) OVER (ORDER BY days_late) / sum(count(*)) OVER () AS share_arrived
FROM purchases
WHERE txn_date IS NOT NULL
GROUP BY days_late
