-- uses: accepted_records
SELECT fetch_id, pos, fetched_at, try_cast(record ->> 'playerId' AS BIGINT) AS player_id,
       record ->> 'name' AS name, record ->> 'role' AS role, record ->> 'team' AS team,
       try_cast(record ->> 'teamId' AS BIGINT) AS team_id,
       unnest(from_json(record, '{
           "time_played_total": "DOUBLE", "eliminations_avg_per_10m": "DOUBLE",
           "hero_damage_avg_per_10m": "DOUBLE", "healing_avg_per_10m": "DOUBLE",
           "deaths_avg_per_10m": "DOUBLE", "final_blows_avg_per_10m": "DOUBLE",
           "ultimates_earned_avg_per_10m": "DOUBLE"}'))
FROM accepted_records WHERE feed = 'season_stats'
