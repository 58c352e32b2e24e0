-- uses: weekly_scores, ownership
SELECT fantasy_team, tag, count(*) AS players, any_value(size) AS roster_size,
       sum(points) AS points, first(name ORDER BY round(points, 9) DESC, name) AS top_player
FROM weekly_scores
JOIN (SELECT *, count(*) OVER (PARTITION BY fantasy_team) AS size FROM ownership) USING (name)
GROUP BY 1, 2
