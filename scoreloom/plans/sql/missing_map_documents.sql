-- uses: match_schedule, map_hero_lines, current_documents
WITH expected AS (
    SELECT DISTINCT match_id, unnest(range(1, games + 1))::INTEGER AS game, games
    FROM match_schedule WHERE games > 0)
SELECT match_id, game, games, CASE WHEN fetch_id IS NULL THEN 'absent' ELSE 'empty' END AS reason
FROM expected
ANTI JOIN map_hero_lines USING (match_id, game)
LEFT JOIN current_documents USING (match_id, game)
