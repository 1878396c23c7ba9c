SELECT DISTINCT event_id, event_type, actor.login AS login, created_at, 'history' AS origin
FROM repo_events
UNION ALL
SELECT event_id, event_type, login, created_at, 'archive'
FROM ({{parsed_archive_lines}}) ANTI JOIN repo_events USING (event_id)
WHERE event_id IS NOT NULL
QUALIFY line_id = min(line_id) OVER (PARTITION BY event_id)
