WITH counts AS (
    SELECT login, count(*) AS pushes FROM ({{parsed_archive_lines}})
    WHERE event_type = 'PushEvent'
    GROUP BY login
), boards AS (
    SELECT 'all' AS board, * FROM counts
    UNION ALL
    SELECT 'employees', * FROM counts SEMI JOIN employee_logins USING (login)
)
SELECT board,
       (row_number() OVER (PARTITION BY board ORDER BY pushes DESC, login NULLS LAST))::INTEGER
           AS place,
       login, pushes
FROM boards
QUALIFY place <= 10
