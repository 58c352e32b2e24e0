-- uses: accepted_records
SELECT fetch_id, pos, try_cast(record ->> '$.competitor.id' AS BIGINT) AS team_id,
       record ->> '$.competitor.name' AS team_name,
       record ->> '$.competitor.abbreviatedName' AS abbrev
FROM accepted_records WHERE feed = 'team_list'
