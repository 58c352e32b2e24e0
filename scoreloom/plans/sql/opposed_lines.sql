-- uses: scored_facts, team_results
SELECT DISTINCT player_id, match_id, game, hero, opponent, points
FROM scored_facts JOIN team_results USING (match_id, team_name)
