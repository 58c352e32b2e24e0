WITH entries AS (
    SELECT upper(name) AS name, true AS is_season_row FROM season_stats
    UNION ALL SELECT upper(player), false FROM rosters)
SELECT name, count(*) FILTER (is_season_row) AS season_rows,
       count(*) FILTER (NOT is_season_row) AS roster_rows,
       greatest(season_rows, 1) * greatest(roster_rows, 1) AS report_copies
FROM entries WHERE name IS NOT NULL GROUP BY 1 HAVING report_copies > 1
