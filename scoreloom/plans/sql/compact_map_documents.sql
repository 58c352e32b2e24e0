-- uses: current_documents
SELECT match_id, game, c.fetch_id, c.fetched_at, min(m.fetched_at) AS first_fetched_at,
       count(*) AS deliveries, count(DISTINCT m.fetch_id) AS fetches,
       count(DISTINCT {'teams': m.teams}) AS versions
FROM current_documents c JOIN map_stats m ON m.esports_match_id = match_id AND m.game_number = game
GROUP BY 1, 2, 3, 4
