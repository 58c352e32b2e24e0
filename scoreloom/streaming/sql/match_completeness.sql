-- uses: current_details
WITH landings AS (
    SELECT esports_match_id, game_number, min(fetched_at) AS landed_at FROM map_stats GROUP BY 1, 2)
SELECT match_id, games, count(landed_at) AS maps_landed, maps_landed = games AS complete,
       CASE WHEN complete THEN max(landed_at) END AS maps_ready_at
FROM current_details
LEFT JOIN landings ON esports_match_id = match_id AND game_number BETWEEN 1 AND games
WHERE games > 0
GROUP BY 1, 2
