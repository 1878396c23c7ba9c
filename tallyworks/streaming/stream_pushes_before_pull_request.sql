WITH events AS (
    SELECT DISTINCT event_id, event_type, payload.action AS action, actor.login AS login,
                    repo.id AS repo_id, created_at
    FROM repo_events
    WHERE actor.login IS NOT NULL AND repo.id IS NOT NULL AND created_at IS NOT NULL
)
SELECT request.event_id, request.login, request.repo_id, request.created_at AS opened_at,
       count(push.event_id) AS pushes, max(push.created_at) AS last_push_at
FROM events AS request
LEFT JOIN (SELECT * FROM events WHERE event_type = 'PushEvent') AS push
       ON push.login = request.login AND push.repo_id = request.repo_id
      AND push.created_at BETWEEN request.created_at - INTERVAL 60 MINUTE AND request.created_at
WHERE request.event_type = 'PullRequestEvent' AND request.action = 'opened'
GROUP BY ALL
