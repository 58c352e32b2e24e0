-- uses: match_results
SELECT match_id, start_time, home AS team_name, away AS opponent, home_score AS own, away_score AS other
FROM match_results
UNION ALL
SELECT match_id, start_time, away, home, away_score, home_score FROM match_results
