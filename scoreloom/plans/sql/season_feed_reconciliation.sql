-- uses: season_points, map_hero_lines
WITH provided AS (SELECT DISTINCT player_id, total_points AS feed_points FROM season_points),
counted AS (
    SELECT player_id, sum(points) AS map_points, count(DISTINCT (match_id, game)) AS played
    FROM map_hero_lines GROUP BY 1)
SELECT player_id, feed_points, map_points, coalesce(played, 0) AS maps,
       CASE WHEN feed_points IS NULL THEN 'no_feed' WHEN map_points IS NULL THEN 'no_maps'
            WHEN abs(feed_points - map_points) <= abs(feed_points) / 10 THEN 'agrees'
            ELSE 'differs' END AS verdict
FROM provided FULL JOIN counted USING (player_id)
