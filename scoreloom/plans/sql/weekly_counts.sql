-- uses: scored_facts
SELECT player_id, tag, count(DISTINCT match_id) AS matches,
       count(DISTINCT (match_id, game)) AS maps, count(DISTINCT match_id + game) AS match_game_keys
FROM scored_facts GROUP BY 1, 2
