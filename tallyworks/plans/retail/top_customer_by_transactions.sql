SELECT customer_id, line_count FROM ({{customer_totals}})
ORDER BY line_count DESC, customer_id
LIMIT 1
