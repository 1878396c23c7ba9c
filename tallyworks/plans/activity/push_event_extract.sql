SELECT event_id, created_at, actor.login AS login, repo.name AS repo_name, payload.ref AS ref_name,
       len(payload.commits)::INTEGER AS commit_count
FROM repo_events
WHERE event_type = 'PushEvent'
