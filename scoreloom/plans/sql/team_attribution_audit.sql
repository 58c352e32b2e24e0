-- uses: scored_facts
WITH lines AS (
    SELECT DISTINCT player_id, name, team_name, match_id, game, hero, points,
           NOT list_contains([c.name FOR c IN competitors], team_name) AS is_stray
    FROM scored_facts JOIN match_list ON id = match_id
    WHERE name IS NOT NULL AND team_name IS NOT NULL
      AND list_count([c.name FOR c IN competitors]) >= 2)
SELECT player_id, name, team_name, count(DISTINCT match_id) AS matches,
       count(DISTINCT match_id) FILTER (is_stray) AS stray_matches,
       sum(points) FILTER (is_stray) AS stray_points
FROM lines GROUP BY 1, 2, 3 HAVING stray_matches > 0
