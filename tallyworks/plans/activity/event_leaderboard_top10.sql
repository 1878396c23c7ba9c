SELECT login, pushes, place FROM ({{push_leaderboard}}) WHERE place <= 10
