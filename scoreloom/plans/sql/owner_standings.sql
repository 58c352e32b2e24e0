-- uses: owner_weekly_scores
WITH weeks AS (
    SELECT a.fantasy_team, any_value(a.points) AS points,
           count(*) FILTER (round(a.points, 9) > round(b.points, 9)) AS won,
           count(*) FILTER (round(a.points, 9) = round(b.points, 9)) - 1 AS drawn,
           count(*) FILTER (round(a.points, 9) < round(b.points, 9)) AS lost
    FROM owner_weekly_scores a JOIN owner_weekly_scores b USING (tag)
    GROUP BY a.fantasy_team, tag)
SELECT fantasy_team, count(*) AS weeks, sum(points) AS points, sum(won)::BIGINT AS wins,
       sum(drawn)::BIGINT AS draws, sum(lost)::BIGINT AS losses,
       rank() OVER (ORDER BY sum(won) DESC) AS place
FROM weeks GROUP BY 1
