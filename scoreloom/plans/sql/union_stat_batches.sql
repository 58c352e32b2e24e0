-- uses: stat_readings, ingest_map_stats
SELECT * FROM stat_readings UNION ALL BY NAME SELECT * FROM ingest_map_stats
