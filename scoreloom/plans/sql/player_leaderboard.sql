-- uses: report_player_value
SELECT rank() OVER (ORDER BY round(total_points, 9) DESC NULLS LAST) AS place,
       player_id, name, role, fantasy_team, total_points
FROM report_player_value
