WITH hourly AS (SELECT *, date_trunc('hour', fetched_at) AS hour_start FROM map_stats),
polled AS (
    SELECT hour_start, count(DISTINCT fetch_id) AS times
    FROM hourly WHERE esports_match_id IS NOT NULL GROUP BY hour_start, esports_match_id)
SELECT hour_start, count(*) AS deliveries, count(DISTINCT fetch_id) AS fetches,
       count(DISTINCT fetch_id) FILTER (teams IS NULL OR len(teams) = 0) AS empty_fetches,
       count(DISTINCT esports_match_id) AS matches,
       (SELECT coalesce(max(times), 0) FROM polled p WHERE p.hour_start = h.hour_start)
           AS top_match_fetches
FROM hourly h GROUP BY 1
