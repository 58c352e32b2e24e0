-- uses: weekly_scores, ownership, single_roles
SELECT tag, role,
       row_number() OVER (
           PARTITION BY tag, role ORDER BY round(points, 9) DESC, name)::INTEGER AS place,
       name, points
FROM weekly_scores JOIN single_roles USING (name) ANTI JOIN ownership USING (name)
QUALIFY place <= 10
