-- uses: map_hero_lines, match_schedule, player_directory
SELECT CASE
    WHEN match_id NOT IN (SELECT id FROM match_list) THEN 'unlisted_match'
    WHEN games IS NULL THEN 'unscheduled_match'
    WHEN games <= 0 THEN 'unplayed_match'
    WHEN game NOT BETWEEN 1 AND games THEN 'extra_map'
    WHEN player_id NOT IN (SELECT id FROM player_list) THEN 'unlisted_player'
    WHEN player_id NOT IN (SELECT player_id FROM player_directory) THEN 'no_membership'
    WHEN player_id IN (SELECT player_id FROM player_directory WHERE name IS NULL)
        THEN 'unnamed_player'
    WHEN player_id NOT IN (SELECT player_id FROM player_directory WHERE team_name IS NOT NULL)
        THEN 'unknown_team'
    ELSE 'reported' END AS reason,
    count(*) AS lines, count(DISTINCT match_id) AS matches, count(DISTINCT player_id) AS players,
    sum(points) AS points
FROM map_hero_lines
LEFT JOIN (SELECT DISTINCT match_id, games FROM match_schedule) USING (match_id)
GROUP BY 1
