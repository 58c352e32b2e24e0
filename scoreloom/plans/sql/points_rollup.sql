-- uses: scored_facts
SELECT ['hero', 'week', 'team', 'all'][1 + bit_count(grouping(team_name, tag, hero))] AS level,
       team_name, tag, hero, count(*) AS facts, count(DISTINCT player_id) AS players,
       count(DISTINCT (match_id, game)) AS maps, sum(points) AS points
FROM scored_facts WHERE team_name IS NOT NULL
GROUP BY ROLLUP (team_name, tag, hero) HAVING count(*) > 0
