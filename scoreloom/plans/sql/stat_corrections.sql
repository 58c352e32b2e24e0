-- uses: downloaded_lines, map_hero_lines
WITH firsts AS (
    SELECT esports_match_id AS match_id, game_number AS game,
           first(fetch_id ORDER BY fetched_at, fetch_id) AS fetch_id
    FROM map_stats WHERE esports_match_id IS NOT NULL AND game_number IS NOT NULL GROUP BY 1, 2),
first_lines AS (SELECT * FROM firsts JOIN downloaded_lines USING (fetch_id))
SELECT match_id, game, player_id, hero,
       CASE WHEN f.points IS NULL THEN 'added' WHEN c.points IS NULL THEN 'removed'
            ELSE 'revised' END AS change,
       f.points AS first_points, c.points AS current_points
FROM first_lines f FULL JOIN map_hero_lines c USING (match_id, game, player_id, hero)
WHERE (abs(f.points - c.points) <= 1e-9) IS NOT TRUE
