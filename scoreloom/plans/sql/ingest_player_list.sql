-- uses: accepted_records
SELECT fetch_id, pos, generate_subscripts(teams, 1)::INTEGER - 1 AS team_pos,
       try_cast(record ->> 'id' AS BIGINT) AS player_id, record ->> 'name' AS name,
       try_cast(unnest(teams) ->> '$.team.id' AS BIGINT) AS team_id
FROM (SELECT *, json_extract(record, '$.teams[*]') AS teams FROM accepted_records)
WHERE feed = 'player_list'
