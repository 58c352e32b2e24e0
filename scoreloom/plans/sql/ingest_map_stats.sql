-- uses: accepted_records
WITH players AS (
    SELECT fetch_id, try_cast(record ->> 'esports_match_id' AS BIGINT) AS match_id,
           try_cast(record ->> 'game_number' AS INTEGER) AS game,
           unnest(json_extract(record, '$.teams[*].players[*]')) AS player
    FROM accepted_records WHERE feed = 'map_stats'),
picks AS (
    SELECT fetch_id, match_id, game, try_cast(player ->> 'esports_player_id' AS BIGINT) AS player_id,
           unnest(json_extract(player, '$.heroes[*]')) AS pick
    FROM players),
entries AS (
    SELECT * EXCLUDE (pick), pick ->> 'name' AS hero,
           unnest(json_extract(pick, '$.stats[*]')) AS entry
    FROM picks)
SELECT * EXCLUDE (entry), entry ->> 'name' AS stat, try_cast(entry ->> 'value' AS DOUBLE) AS value
FROM entries WHERE json_type(entry) = 'OBJECT'
