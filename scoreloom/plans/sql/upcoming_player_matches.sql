-- uses: match_schedule, player_directory, map_hero_lines
WITH entrants AS (
    SELECT id AS match_id, unnest([c.name FOR c IN competitors]) AS team_name FROM match_list),
usual AS (
    SELECT player_id, sum(points) / count(DISTINCT match_id) AS mean_points
    FROM map_hero_lines WHERE match_id IN (SELECT match_id FROM match_schedule WHERE games > 0)
    GROUP BY 1)
SELECT player_id, team_name, tag, count(DISTINCT match_id) AS open_matches,
       min(start_time) AS first_start, any_value(mean_points) AS mean_points
FROM match_schedule
JOIN entrants USING (match_id)
JOIN player_directory USING (team_name)
LEFT JOIN usual USING (player_id)
WHERE games <= 0
GROUP BY 1, 2, 3
