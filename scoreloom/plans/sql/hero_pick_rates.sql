-- uses: tagged_lines
WITH weeks AS (
    SELECT tag, count(DISTINCT (match_id, game, player_id)) AS appearances
    FROM tagged_lines GROUP BY 1)
SELECT tag, hero, count(*) AS picks, count(*) / any_value(appearances) AS pick_rate,
       avg(points) AS mean_points, rank() OVER (PARTITION BY tag ORDER BY count(*) DESC) AS place
FROM tagged_lines JOIN weeks USING (tag)
GROUP BY 1, 2
