-- uses: scored_facts
WITH own AS (
    SELECT upper(name) AS name, team_name, tag, match_id, count(DISTINCT game) AS played_maps
    FROM scored_facts WHERE name IS NOT NULL GROUP BY 1, 2, 3, 4),
whole AS (
    SELECT team_name, tag, match_id, count(DISTINCT game) AS total_maps
    FROM scored_facts GROUP BY 1, 2, 3)
SELECT own.*, total_maps, played_maps / total_maps AS percent_play
FROM own JOIN whole USING (team_name, tag, match_id)
