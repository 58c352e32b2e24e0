-- uses: current_documents, downloaded_readings, map_hero_lines
WITH cells AS (
    SELECT stat, avg(value) AS cell
    FROM current_documents JOIN downloaded_readings USING (fetch_id)
    WHERE player_id IS NOT NULL AND hero IS NOT NULL AND stat IS NOT NULL AND value IS NOT NULL
    GROUP BY fetch_id, player_id, hero, stat)
SELECT stat, lines, count(*) FILTER (cell <> 0) AS nonzero_lines, sum(cell) AS total,
       CASE WHEN count(*) < lines THEN greatest(max(cell), 0) ELSE max(cell) END AS highest
FROM (SELECT *, (SELECT count(*) FROM map_hero_lines) AS lines FROM cells)
GROUP BY stat, lines
