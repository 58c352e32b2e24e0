-- uses: season_points, ownership
WITH pool AS (
    SELECT DISTINCT player_id, role, upper(name) IN (SELECT name FROM ownership) AS owned, total_points
    FROM season_points WHERE name IS NOT NULL AND role IS NOT NULL AND total_points IS NOT NULL)
SELECT *, max(total_points) FILTER (NOT owned) OVER (PARTITION BY role) AS replacement_points,
       CASE WHEN abs(total_points - replacement_points) < 1e-4 THEN 0
            ELSE total_points - replacement_points END AS surplus,
       cume_dist() OVER (PARTITION BY role ORDER BY round(total_points, 9)) AS role_percentile
FROM pool
