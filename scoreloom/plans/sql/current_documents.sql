SELECT esports_match_id AS match_id, game_number AS game, fetch_id, fetched_at, teams
FROM map_stats
WHERE esports_match_id IS NOT NULL AND game_number IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY esports_match_id, game_number ORDER BY fetched_at DESC, fetch_id DESC) = 1
