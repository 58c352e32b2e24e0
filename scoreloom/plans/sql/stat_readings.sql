-- uses: current_documents, downloaded_readings, match_schedule
SELECT match_id, game, player_id, hero, stat, value
FROM current_documents
JOIN (SELECT DISTINCT match_id, games FROM match_schedule) USING (match_id)
JOIN downloaded_readings USING (fetch_id)
WHERE game BETWEEN 1 AND games
