-- uses: weekly_scores, ownership, single_roles
SELECT fantasy_team, tag, role,
       row_number() OVER (
           PARTITION BY fantasy_team, tag, role ORDER BY round(points, 9) DESC, name)::INTEGER AS slot,
       name, points
FROM weekly_scores JOIN ownership USING (name) JOIN single_roles USING (name)
QUALIFY slot <= 2
