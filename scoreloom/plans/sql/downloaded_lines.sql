-- uses: downloaded_readings
SELECT fetch_id, player_id, hero,
       coalesce(avg(value) FILTER (stat = 'eliminations'), 0) AS eliminations,
       coalesce(avg(value) FILTER (stat = 'damage'), 0) AS damage,
       coalesce(avg(value) FILTER (stat = 'healing'), 0) AS healing,
       coalesce(avg(value) FILTER (stat = 'deaths'), 0) AS deaths,
       eliminations * 0.5 + damage / 1000 + healing / 1000 AS points
FROM downloaded_readings
WHERE player_id IS NOT NULL AND hero IS NOT NULL AND stat IS NOT NULL AND value IS NOT NULL
GROUP BY fetch_id, player_id, hero
