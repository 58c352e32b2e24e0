-- uses: map_hero_lines
SELECT match_id, player_id, count(DISTINCT game) AS maps, sum(eliminations) AS eliminations,
       sum(damage) AS damage, sum(healing) AS healing, sum(points) AS points
FROM map_hero_lines GROUP BY 1, 2
