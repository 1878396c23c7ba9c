SELECT count(*) AS line_count, count(*) FILTER (line_kind = 'bonus') AS bonus_lines
FROM ({{effective_transactions}})
