WITH RECURSIVE nodes AS (
    SELECT line_id, '' AS path, doc AS node
    FROM ({{parsed_archive_lines}}) WHERE event_type = 'PushEvent'
    UNION ALL
    SELECT line_id,
           nodes.path || if(json_type(node) = 'ARRAY', '[' || child.key || ']', '.' || child.key),
           child.value
    FROM nodes, json_each(node) AS child
    WHERE json_type(node) IN ('OBJECT', 'ARRAY')
)
SELECT line_id, path[2:] AS field_path,
       CASE WHEN json_type(node) = 'VARCHAR' THEN node ->> '$' END AS text_value,
       CASE WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(node ->> '$' AS DOUBLE) END AS number_value,
       CASE WHEN json_type(node) = 'BOOLEAN' THEN (node ->> '$') = 'true' END AS boolean_value
FROM nodes
WHERE json_type(node) NOT IN ('OBJECT', 'ARRAY', 'NULL')
