-- uses: weekly_scores
SELECT name, tag, points, lag(points) OVER season AS previous_points,
       avg(points) OVER (season ROWS 2 PRECEDING) AS recent_mean,
       sum(points) OVER season AS running_points
FROM weekly_scores
WINDOW season AS (PARTITION BY name ORDER BY tag)
