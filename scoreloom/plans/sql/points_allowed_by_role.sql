-- uses: opposed_lines
WITH conceded AS (
    SELECT opponent, coalesce(s.role, 'unknown') AS role, count(DISTINCT match_id) AS matches,
           sum(points) AS points
    FROM opposed_lines
    LEFT JOIN (SELECT DISTINCT player_id, role FROM season_stats) s USING (player_id)
    GROUP BY 1, 2)
SELECT *, points / matches AS points_per_match,
       rank() OVER (PARTITION BY role ORDER BY round(points / matches, 9) DESC) AS place
FROM conceded
