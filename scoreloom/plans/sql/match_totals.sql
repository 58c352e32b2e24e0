-- uses: scored_facts
SELECT name, tag, team_name, match_id, sum(eliminations) AS eliminations, sum(damage) AS damage,
       sum(healing) AS healing, sum(points) AS points
FROM scored_facts
WHERE name IS NOT NULL AND team_name IS NOT NULL
GROUP BY name, tag, team_name, match_id
