-- uses: accepted_records
WITH entries AS (
    SELECT fetch_id, try_cast(record ->> 'id' AS BIGINT) AS match_id,
           generate_subscripts(games, 1)::INTEGER - 1 AS pos, unnest(games) AS entry
    FROM (SELECT *, json_extract(record, '$.games[*]') AS games FROM accepted_records)
    WHERE feed = 'match_details')
SELECT fetch_id, pos, match_id, try_cast(entry ->> 'number' AS INTEGER) AS game,
       entry ->> 'state' AS state,
       coalesce(bool_or(state = 'PENDING') OVER (PARTITION BY fetch_id), false) AS has_pending
FROM entries WHERE json_type(entry) = 'OBJECT'
