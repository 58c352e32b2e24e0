-- uses: upsert_map_lines, ingest_match_details, judged_responses, current_details
-- uses: match_schedule, player_directory
WITH answered AS (
    SELECT (payload[1] ->> '$.id')::BIGINT AS match_id, fetched_at, true AS is_added, fetch_id,
           (SELECT if(bool_or(has_pending), 0, max(game)) FROM ingest_match_details d
            WHERE d.fetch_id = r.fetch_id) AS games
    FROM judged_responses r WHERE feed = 'match_details' AND verdict = 'ok'),
states AS (
    SELECT match_id, games
    FROM (SELECT * FROM answered
          UNION ALL SELECT match_id, fetched_at, false, fetch_id, games FROM current_details)
    QUALIFY row_number() OVER (
        PARTITION BY match_id ORDER BY fetched_at DESC, is_added DESC, fetch_id DESC) = 1)
SELECT player_id, match_id, game, hero, tag, team_id, team_name, abbrev, name,
       eliminations, damage, healing, deaths, points
FROM upsert_map_lines
JOIN player_directory USING (player_id)
JOIN (SELECT DISTINCT match_id, tag FROM match_schedule) USING (match_id)
JOIN states USING (match_id)
WHERE game BETWEEN 1 AND games
