-- uses: match_play_share
SELECT name, team_name, tag, sum(played_maps)::BIGINT AS played_maps,
       sum(total_maps)::BIGINT AS total_maps, avg(percent_play) AS percent_play
FROM match_play_share
GROUP BY name, team_name, tag
