-- Every purchase line with its typed fields, and a reason if it is malformed.
WITH split AS (
    SELECT *, string_split(rtrim(line_text, '#'), '#') AS f FROM purchase_lines
), typed AS (
    SELECT line_id, file_name, line_text, len(f) AS field_count,
           CASE WHEN regexp_full_match(f[1], '\d{4}-\d\d-\d\d') AND f[1] NOT LIKE '0000%'
                THEN try_cast(f[1] AS DATE) END AS txn_date,
           f[2] AS txn_time,
           CASE WHEN regexp_full_match(f[3], '[+-]?\d+')
                THEN try_cast(f[3] AS INTEGER)::BIGINT END AS customer_id,
           CASE WHEN regexp_full_match(f[4], '[+-]?\d+')
                THEN try_cast(f[4] AS INTEGER)::BIGINT END AS item_id,
           CASE WHEN regexp_full_match(f[5], '[+-]?\d+')
                THEN try_cast(f[5] AS INTEGER) END AS items_num,
           CASE WHEN regexp_full_match(f[6], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                     AND abs(try_cast(f[6] AS DECIMAL(38, 20))) < 1000000000000000
                THEN try_cast(f[6] AS DECIMAL(18, 2)) END AS total_price
    FROM split
)
SELECT * EXCLUDE (field_count),
       CASE WHEN line_text = '' THEN 'blank'
            WHEN field_count < 6 THEN 'short'
            WHEN customer_id IS NULL OR item_id IS NULL OR items_num IS NULL THEN 'bad_integer'
            WHEN total_price IS NULL THEN 'bad_amount' END AS reason
FROM typed
