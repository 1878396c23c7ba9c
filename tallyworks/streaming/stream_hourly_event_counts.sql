SELECT date_trunc('hour', created_at) AS hour_start, event_type,
       count(DISTINCT event_id) AS event_count
FROM repo_events
WHERE created_at IS NOT NULL
GROUP BY ALL
