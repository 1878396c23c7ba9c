-- Who has pushed to which repository.
SELECT DISTINCT actor.login AS login, repo.id AS repo_id
FROM repo_events
WHERE event_type = 'PushEvent' AND actor.login IS NOT NULL AND repo.id IS NOT NULL
