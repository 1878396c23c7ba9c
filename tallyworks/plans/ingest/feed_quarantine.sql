SELECT feed, line_id, file_name, line_text, reason
FROM (
    SELECT 'purchase_lines' AS feed, * FROM ({{parsed_purchase_lines}})
    UNION ALL BY NAME
    SELECT 'product_lines' AS feed, * FROM ({{parsed_product_lines}})
    UNION ALL BY NAME
    SELECT 'archive_lines' AS feed, * FROM ({{parsed_archive_lines}})
)
WHERE reason IS NOT NULL
