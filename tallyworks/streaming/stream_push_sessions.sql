WITH marked AS (
    SELECT login, created_at,
           created_at > lag(created_at) OVER (PARTITION BY login ORDER BY created_at)
                        + INTERVAL 30 MINUTE AS opens
    FROM ({{push_event_extract}})
    WHERE login IS NOT NULL AND created_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY login ORDER BY created_at) AS session_no
    FROM marked
)
SELECT login, min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS pushes
FROM numbered
GROUP BY login, session_no
