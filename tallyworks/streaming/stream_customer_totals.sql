SELECT customer_id, line_count, spend::DOUBLE AS spend, last_day FROM ({{customer_totals}})
