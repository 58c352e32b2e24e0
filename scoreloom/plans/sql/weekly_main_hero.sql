-- uses: weekly_hero_points
SELECT name, tag, hero AS main, points FROM weekly_hero_points
QUALIFY round(points, 9) = max(round(points, 9)) OVER (PARTITION BY name, tag)
