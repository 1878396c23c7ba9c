WITH active AS (
    SELECT actor.login AS login, count(*) AS n, count(*) FILTER (event_type = 'PushEvent') AS pushed
    FROM repo_events
    GROUP BY 1
), listed AS (
    SELECT login, count(*) AS times_listed FROM employee_logins GROUP BY login
), folded AS (
    SELECT login, translate(trim(login, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                            'abcdefghijklmnopqrstuvwxyz') AS plain
    FROM (SELECT login FROM active UNION SELECT login FROM listed)
)
SELECT login, times_listed, coalesce(n, 0) AS event_count, coalesce(pushed, 0) AS pushes,
       CASE WHEN pushed > 0 THEN 'pushing'
            WHEN n > 0 THEN 'no_pushes'
            WHEN plain IN (SELECT plain FROM folded JOIN active USING (login)) THEN 'near_match'
            ELSE 'unseen' END AS status
FROM listed JOIN folded USING (login) LEFT JOIN active USING (login)
