WITH RECURSIVE edges AS MATERIALIZED ({{contributions}}),
reached(login, hops, nearest_employee) USING KEY (login) AS (
    SELECT DISTINCT login, 0, login FROM edges SEMI JOIN employee_logins USING (login)
    UNION ALL
    SELECT login, min(hops) + 1, min(employee)
    FROM (SELECT repo_id, min(hops) AS hops, min(nearest_employee) AS employee
          FROM reached JOIN edges USING (login)
          GROUP BY repo_id)
    JOIN edges USING (repo_id)
    WHERE login NOT IN (SELECT login FROM recurring.reached)
    GROUP BY login
)
SELECT login, hops, nearest_employee
FROM (SELECT DISTINCT login FROM edges) LEFT JOIN reached USING (login)
