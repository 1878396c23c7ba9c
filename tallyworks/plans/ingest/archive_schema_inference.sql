WITH RECURSIVE nodes AS (
    SELECT line_id, '' AS path, doc AS node FROM ({{parsed_archive_lines}}) WHERE reason IS NULL
    UNION ALL
    SELECT line_id, nodes.path || if(json_type(node) = 'ARRAY', '[]', '.' || child.key), child.value
    FROM nodes, json_each(node) AS child
    WHERE json_type(node) IN ('OBJECT', 'ARRAY')
), kinds AS (
    SELECT path[2:] AS field_path,
           CASE WHEN json_type(node) = 'VARCHAR' THEN 'string'
                WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(json_type(node)) END AS json_kind,
           count(DISTINCT line_id) AS line_count
    FROM nodes
    WHERE path <> ''
    GROUP BY ALL
)
SELECT *, count(*) FILTER (json_kind <> 'null') OVER (PARTITION BY field_path) > 1 AS conflicting
FROM kinds
