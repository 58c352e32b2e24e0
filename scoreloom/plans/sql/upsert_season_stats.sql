-- uses: ingest_season_stats
WITH updates AS (
    SELECT * EXCLUDE (fetch_id, pos, fetched_at) FROM ingest_season_stats
    WHERE player_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY player_id ORDER BY fetched_at DESC, fetch_id DESC, pos DESC) = 1)
SELECT *, CASE WHEN player_id IN (SELECT player_id FROM season_stats) THEN 'replaced'
               ELSE 'inserted' END AS change
FROM updates
UNION ALL BY NAME
SELECT DISTINCT *, 'kept' AS change FROM season_stats ANTI JOIN updates USING (player_id)
