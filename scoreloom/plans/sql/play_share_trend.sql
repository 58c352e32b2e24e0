-- uses: weekly_play_share
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY name, team_name ORDER BY tag) AS number,
           count(*) OVER (PARTITION BY name, team_name) AS weeks
    FROM weekly_play_share)
SELECT name, team_name, weeks, max(tag) AS latest_tag, arg_max(percent_play, tag) AS latest_share,
       avg(percent_play) FILTER (number < weeks) AS earlier_share,
       CASE WHEN weeks = 1 THEN NULL WHEN abs(regr_slope(percent_play, number)) < 1e-9 THEN 0
            ELSE regr_slope(percent_play, number) END AS slope
FROM numbered GROUP BY 1, 2, 3
