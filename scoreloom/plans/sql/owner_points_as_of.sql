-- uses: match_totals, match_schedule, roster_history
SELECT coalesce(h.fantasy_team, 'FreeAgent') AS fantasy_team, tag, count(*) AS player_matches,
       count(DISTINCT upper(name)) AS players, sum(points) AS points
FROM match_totals
JOIN (SELECT DISTINCT match_id, start_time FROM match_schedule) USING (match_id)
LEFT JOIN roster_history h ON h.player = upper(name) AND h.valid_from <= start_time
    AND start_time < coalesce(h.valid_to, 'infinity'::TIMESTAMP)
GROUP BY 1, 2
