-- Every catalog line with its typed fields, and a reason if it is malformed.
WITH split AS (
    SELECT *, string_split(rtrim(line_text, '#'), '#') AS f FROM product_lines
), typed AS (
    SELECT line_id, file_name, line_text, len(f) AS field_count,
           CASE WHEN regexp_full_match(f[1], '[+-]?\d+')
                THEN try_cast(f[1] AS INTEGER)::BIGINT END AS product_id,
           f[2] AS product_name,
           CASE WHEN regexp_full_match(f[3], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                     AND abs(try_cast(f[3] AS DECIMAL(38, 20))) < 1000000000000000
                THEN try_cast(f[3] AS DECIMAL(18, 2)) END AS total_value,
           CASE WHEN regexp_full_match(f[4], '[+-]?\d+')
                THEN try_cast(f[4] AS INTEGER) END AS items_num
    FROM split
)
SELECT * EXCLUDE (field_count),
       CASE WHEN line_text = '' THEN 'blank'
            WHEN field_count < 4 THEN 'short'
            WHEN product_id IS NULL THEN 'bad_integer' END AS reason
FROM typed
