WITH accounts AS (
    SELECT actor.id AS actor_id,
           last(actor.login ORDER BY created_at NULLS FIRST, event_id) AS login
    FROM repo_events WHERE actor.login <> '' GROUP BY ALL
), repositories AS (
    SELECT repo.id AS repo_id,
           last(repo.name ORDER BY created_at NULLS FIRST, event_id) AS repo_name
    FROM repo_events WHERE repo.name <> '' GROUP BY ALL
), pushed AS (
    SELECT repo.id AS repo_id, event_id, created_at AS pushed_at, actor.id AS actor_id,
           unnest(payload.commits) AS c, generate_subscripts(payload.commits, 1) AS nth
    FROM repo_events WHERE event_type = 'PushEvent' AND repo.id IS NOT NULL
), commits AS (
    SELECT *, count(DISTINCT event_id) OVER (PARTITION BY repo_id, c.sha) AS push_count
    FROM pushed WHERE c.sha IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY repo_id, c.sha ORDER BY pushed_at NULLS FIRST, event_id, nth) = 1
)
SELECT repo_id, c.sha AS sha, repo_name, event_id, pushed_at, actor_id, login,
       c.author AS author, c.message AS message, push_count
FROM commits LEFT JOIN repositories USING (repo_id) LEFT JOIN accounts USING (actor_id)
