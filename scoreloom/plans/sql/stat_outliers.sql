-- uses: map_hero_lines
WITH centred AS (
    SELECT match_id, game, player_id, hero, points,
           median(points) OVER (PARTITION BY hero) AS median_points
    FROM map_hero_lines)
SELECT *, median(abs(points - median_points)) OVER (PARTITION BY hero) AS deviation
FROM centred
QUALIFY deviation >= 1e-9 AND abs(points - median_points) > 6 * deviation
