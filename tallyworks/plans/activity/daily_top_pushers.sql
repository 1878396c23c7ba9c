WITH counts AS (
    SELECT created_at::DATE AS push_day, login, count(*) AS pushes
    FROM ({{push_event_extract}})
    WHERE created_at IS NOT NULL AND login IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY push_day ORDER BY pushes DESC, login) AS place
    FROM counts
)
SELECT today.push_day, today.place::INTEGER AS place, today.login, today.pushes,
       yesterday.place AS previous_place
FROM ranked AS today
LEFT JOIN ranked AS yesterday
       ON yesterday.login = today.login AND yesterday.push_day = today.push_day - 1
WHERE today.place <= 10
