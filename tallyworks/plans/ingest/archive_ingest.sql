SELECT line_id, event_id, event_type, actor_id, login, repo_id, repo_name, created_at, commit_count
FROM ({{parsed_archive_lines}})
WHERE reason IS NULL
