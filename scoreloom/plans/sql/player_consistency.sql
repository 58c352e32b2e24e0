-- uses: map_hero_lines
SELECT player_id, count(*) AS maps, avg(score) AS mean_points,
       CASE WHEN stddev_samp(score) < 1e-4 THEN 0 ELSE stddev_samp(score) END AS spread,
       quantile_cont(score, 0.1) AS floor_points, quantile_cont(score, 0.5) AS median_points,
       quantile_cont(score, 0.9) AS ceiling_points
FROM (SELECT player_id, sum(points) AS score FROM map_hero_lines GROUP BY player_id, match_id, game)
GROUP BY 1
