SELECT customer_id, line_count, t.spend::DOUBLE AS spend,
       row_number() OVER (ORDER BY line_count DESC, customer_id) AS count_place,
       row_number() OVER (ORDER BY t.spend DESC, customer_id) AS spend_place
FROM ({{customer_totals}}) AS t
