SELECT customer_id, t.spend::DOUBLE AS spend FROM ({{customer_totals}}) AS t
ORDER BY t.spend DESC, customer_id
LIMIT 1
