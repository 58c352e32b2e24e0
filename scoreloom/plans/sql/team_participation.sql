-- uses: scored_facts
SELECT team_name, count(DISTINCT match_id) AS matches_played_team,
       count(DISTINCT (match_id, game)) AS maps_played_team
FROM scored_facts WHERE team_name IS NOT NULL GROUP BY 1
