-- uses: current_documents, downloaded_lines
SELECT match_id, game, player_id, hero, eliminations, damage, healing, deaths, points
FROM current_documents JOIN downloaded_lines USING (fetch_id)
