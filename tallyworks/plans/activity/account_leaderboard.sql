SELECT actor.id AS actor_id,
       first(actor.login ORDER BY created_at DESC NULLS LAST, event_id DESC)
           FILTER (actor.login IS NOT NULL) AS login,
       count(DISTINCT event_id) AS pushes,
       row_number() OVER (ORDER BY pushes DESC, actor_id) AS place
FROM repo_events
WHERE event_type = 'PushEvent' AND actor.id IS NOT NULL
GROUP BY actor_id
