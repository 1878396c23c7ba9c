SELECT login, pushes, employee_place AS place FROM ({{push_leaderboard}}) WHERE is_employee
