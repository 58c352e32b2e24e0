-- uses: judged_responses
SELECT * FROM (
    SELECT feed, fetch_id, fetched_at, generate_subscripts(payload, 1)::INTEGER - 1 AS pos,
           unnest(payload) AS record
    FROM judged_responses WHERE verdict = 'ok')
WHERE json_type(record) = 'OBJECT'
