SELECT upper(name) AS name, min(role) AS role
FROM season_stats WHERE name IS NOT NULL AND role IS NOT NULL GROUP BY 1
