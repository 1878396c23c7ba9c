WITH pushed AS (
    SELECT repo.id AS repo_id, actor.login AS login,
           actor.login IN (SELECT login FROM employee_logins) AS listed
    FROM repo_events
    WHERE event_type = 'PushEvent' AND repo.id IS NOT NULL
)
SELECT repo_id, count(*) AS pushes, count(DISTINCT login) AS pushers,
       count(*) FILTER (listed) AS employee_pushes,
       count(DISTINCT login) FILTER (listed) AS employee_pushers,
       count(*) FILTER (listed) / count(*) AS employee_share
FROM pushed
GROUP BY repo_id
