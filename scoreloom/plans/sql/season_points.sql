SELECT *,
       eliminations_avg_per_10m * 0.5 + healing_avg_per_10m / 1000
           + hero_damage_avg_per_10m / 1000 AS points10m,
       time_played_total / 60 AS minutes_played,
       points10m * (minutes_played / 10) AS total_points
FROM season_stats
