-- uses: team_results
WITH runs AS (
    SELECT *,
           row_number() OVER (PARTITION BY team_name ORDER BY start_time NULLS LAST, match_id)
           - row_number() OVER (
               PARTITION BY team_name, own > other ORDER BY start_time NULLS LAST, match_id) AS run
    FROM team_results),
streaks AS (
    SELECT *, count(*) FILTER (own > other) OVER (PARTITION BY team_name, run) AS streak FROM runs),
records AS (
    SELECT team_name, count(*) FILTER (own > other) AS wins, count(*) FILTER (own = other) AS draws,
           count(*) FILTER (own < other) AS losses, sum(own)::BIGINT AS maps_won,
           sum(other)::BIGINT AS maps_lost, max(streak) AS longest_streak
    FROM streaks GROUP BY 1)
SELECT *, rank() OVER (ORDER BY wins DESC, maps_won - maps_lost DESC) AS place FROM records
