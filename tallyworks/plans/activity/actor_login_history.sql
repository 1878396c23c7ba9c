WITH events AS (
    SELECT DISTINCT event_id, event_type, actor.id AS actor_id, actor.login AS login, created_at
    FROM repo_events
    WHERE actor.id IS NOT NULL AND actor.login IS NOT NULL AND created_at IS NOT NULL
), marked AS (
    SELECT *, login IS DISTINCT FROM
              lag(login) OVER (PARTITION BY actor_id ORDER BY created_at, event_id) AS changed
    FROM events
), numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY actor_id ORDER BY created_at, event_id)
                  AS run
    FROM marked
)
SELECT actor_id, run::INTEGER AS run_no, login, min(created_at) AS valid_from,
       lead(min(created_at)) OVER (PARTITION BY actor_id ORDER BY run) AS valid_to,
       count(*) FILTER (event_type = 'PushEvent') AS pushes
FROM numbered
GROUP BY actor_id, run, login
