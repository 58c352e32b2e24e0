-- uses: map_hero_lines, player_directory, match_schedule
SELECT player_id, match_id, game, hero, tag, team_id, team_name, abbrev, name,
       eliminations, damage, healing, deaths, points
FROM map_hero_lines
JOIN player_directory USING (player_id)
JOIN (SELECT DISTINCT match_id, tag, games FROM match_schedule) USING (match_id)
WHERE game BETWEEN 1 AND games
