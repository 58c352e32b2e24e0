-- uses: accepted_records
SELECT fetch_id, pos, try_cast(record ->> 'id' AS BIGINT) AS match_id,
       try_cast(record ->> 'startDate' AS BIGINT) AS start_date, epoch_ms(start_date) AS start_time,
       [c.name FOR c IN from_json(json_extract(record, '$.competitors'), '[{"name": "VARCHAR"}]')]
           AS competitors
FROM accepted_records WHERE feed = 'match_list'
