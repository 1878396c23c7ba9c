WITH pushed AS (
    SELECT event_id, repo.id AS repo_id, unnest(payload.commits) AS c
    FROM repo_events
    WHERE event_type = 'PushEvent'
)
SELECT translate(c.author, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS author,
       count(DISTINCT c.sha) AS commit_count, count(DISTINCT event_id) AS push_count,
       count(DISTINCT repo_id) AS repo_count
FROM pushed
WHERE c.sha IS NOT NULL AND c.author IS NOT NULL
GROUP BY 1
