-- uses: accepted_records, ingest_map_stats, map_hero_lines
WITH newest AS (
    SELECT fetch_id, fetched_at, try_cast(record ->> 'esports_match_id' AS BIGINT) AS match_id,
           try_cast(record ->> 'game_number' AS INTEGER) AS game
    FROM accepted_records WHERE feed = 'map_stats'
    QUALIFY row_number() OVER (
        PARTITION BY match_id, game ORDER BY fetched_at DESC, fetch_id DESC) = 1),
updates AS (
    SELECT * FROM newest n WHERE NOT EXISTS (
        SELECT 1 FROM map_stats m
        WHERE m.esports_match_id = n.match_id AND m.game_number = n.game
          AND m.fetched_at > n.fetched_at))
SELECT *, 'stored' AS origin FROM map_hero_lines ANTI JOIN updates USING (match_id, game)
UNION ALL
SELECT match_id, game, player_id, hero,
       coalesce(avg(value) FILTER (stat = 'eliminations'), 0) AS eliminations,
       coalesce(avg(value) FILTER (stat = 'damage'), 0) AS damage,
       coalesce(avg(value) FILTER (stat = 'healing'), 0) AS healing,
       coalesce(avg(value) FILTER (stat = 'deaths'), 0) AS deaths,
       eliminations * 0.5 + damage / 1000 + healing / 1000 AS points, 'merged'
FROM ingest_map_stats SEMI JOIN updates USING (fetch_id)
WHERE player_id IS NOT NULL AND hero IS NOT NULL AND stat IS NOT NULL AND value IS NOT NULL
GROUP BY match_id, game, player_id, hero
