WITH RECURSIVE edges AS MATERIALIZED ({{contributions}}),
labels(login, label) USING KEY (login) AS (
    SELECT DISTINCT login, login FROM edges
    UNION ALL
    SELECT edges.login, min(repos.label)
    FROM (SELECT repo_id, min(label) AS label FROM labels JOIN edges USING (login) GROUP BY repo_id)
         AS repos
    JOIN edges USING (repo_id)
    JOIN recurring.labels AS known ON known.login = edges.login
    WHERE repos.label < known.label
    GROUP BY edges.login
), sizes AS (
    SELECT label, count(DISTINCT login) AS group_size, count(DISTINCT repo_id) AS group_repos
    FROM labels JOIN edges USING (login)
    GROUP BY label
)
SELECT login, label AS group_login, group_size, group_repos FROM labels JOIN sizes USING (label)
