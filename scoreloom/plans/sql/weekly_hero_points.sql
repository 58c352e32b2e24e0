-- uses: scored_facts
SELECT upper(name) AS name, tag, hero, sum(points) AS points
FROM scored_facts
WHERE name IS NOT NULL AND team_name IS NOT NULL
GROUP BY 1, 2, 3
