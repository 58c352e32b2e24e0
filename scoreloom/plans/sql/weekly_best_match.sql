-- uses: match_totals
SELECT * FROM match_totals
QUALIFY round(points, 9) = max(round(points, 9)) OVER (PARTITION BY name, tag)
