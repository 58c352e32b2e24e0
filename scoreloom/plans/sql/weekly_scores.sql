-- uses: match_totals
SELECT upper(name) AS name, tag, max(points) AS points FROM match_totals GROUP BY 1, 2
