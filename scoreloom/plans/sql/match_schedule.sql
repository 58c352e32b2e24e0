-- uses: current_details
SELECT DISTINCT c.id AS match_id, c.stage, c.week, c.tag, m.start_date,
       epoch_ms(m.start_date) AS start_time,
       m.competitors[1].name || ' vs. ' || m.competitors[2].name AS contest,
       coalesce(d.games, 0) AS games
FROM match_calendar c
JOIN match_list m ON m.id = c.id
LEFT JOIN current_details d ON d.match_id = c.id
WHERE c.tag IS NOT NULL AND len(m.competitors) > 0
