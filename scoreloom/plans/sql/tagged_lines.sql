-- uses: map_hero_lines
SELECT * FROM map_hero_lines
JOIN (SELECT DISTINCT id AS match_id, tag FROM match_calendar WHERE tag IS NOT NULL) USING (match_id)
