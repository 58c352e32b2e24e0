WITH parsed AS (
    SELECT DISTINCT ON (fetch_id) *, CASE WHEN json_valid(body) THEN body END::JSON AS doc,
           CASE feed WHEN 'season_stats' THEN '$.data' WHEN 'team_list' THEN '$.competitors'
                     ELSE '$.content' END AS envelope
    FROM feed_responses),
counted AS (
    SELECT *, CASE
        WHEN feed = 'match_details' THEN
            CASE WHEN json_type(doc, '$.id') LIKE '%BIGINT' THEN [doc] END
        WHEN feed = 'map_stats' THEN
            CASE WHEN json_type(doc, '$.esports_match_id') LIKE '%BIGINT'
                  AND json_type(doc, '$.game_number') LIKE '%BIGINT' THEN [doc] END
        WHEN json_type(doc, envelope) = 'ARRAY' THEN json_extract(json_extract(doc, envelope), '$[*]')
    END AS payload
    FROM parsed)
SELECT fetch_id, fetched_at, feed, payload, CASE
    WHEN feed NOT IN ('season_stats', 'match_list', 'player_list', 'team_list', 'match_details',
                      'map_stats') THEN 'unknown_feed'
    WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
    WHEN body IS NULL OR regexp_full_match(body, '[ \t\r\n]*') THEN 'empty'
    WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
    WHEN payload IS NULL THEN 'no_payload'
    ELSE 'ok' END AS verdict
FROM counted
