-- uses: scored_facts, weekly_counts
SELECT player_id, match_id, game, hero, f.tag, team_name, points,
       c.tag AS count_tag, matches, match_game_keys
FROM scored_facts f JOIN weekly_counts c USING (player_id)
