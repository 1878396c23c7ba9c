WITH counts AS (
    SELECT login, count(*) AS pushes,
           coalesce(login IN (SELECT login FROM employee_logins), false) AS is_employee
    FROM ({{push_event_extract}})
    GROUP BY login
)
SELECT login, pushes, row_number() OVER (ORDER BY pushes DESC, login NULLS LAST) AS place,
       is_employee,
       CASE WHEN is_employee
            THEN row_number() OVER (PARTITION BY is_employee ORDER BY pushes DESC, login) END
           AS employee_place
FROM counts
