-- uses: match_totals
SELECT m.name, m.tag, m.points, t.name AS found_name, t.tag AS found_tag, team_name, match_id,
       m.name = t.name AND m.tag = t.tag AS is_own
FROM (SELECT name, tag, max(points) AS points FROM match_totals GROUP BY 1, 2) m
JOIN match_totals t ON round(t.points, 9) = round(m.points, 9)
