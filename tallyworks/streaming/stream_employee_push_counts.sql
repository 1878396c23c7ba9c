SELECT login, count(*) AS pushes, max(created_at) AS last_push_at
FROM ({{parsed_archive_lines}}) SEMI JOIN employee_logins USING (login)
WHERE event_type = 'PushEvent'
GROUP BY login
