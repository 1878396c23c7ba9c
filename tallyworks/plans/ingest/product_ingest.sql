SELECT line_id, product_id, product_name, total_value::DOUBLE AS total_value, items_num
FROM ({{parsed_product_lines}})
WHERE reason IS NULL
