-- uses: accepted_records, ingest_match_list, ingest_player_list, ingest_team_list
-- uses: map_hero_lines, current_details
WITH newest AS (
    SELECT feed, fetch_id, pos, id
    FROM (SELECT *, try_cast(if(feed = 'team_list', record ->> '$.competitor.id',
                                record ->> '$.id') AS BIGINT) AS id FROM accepted_records)
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY feed, id ORDER BY fetched_at DESC, fetch_id DESC, pos DESC) = 1),
memberships AS (
    SELECT player_id, name, team_id FROM ingest_player_list SEMI JOIN newest USING (fetch_id, pos)
    UNION
    SELECT id, name, unnest(teams).team.id FROM player_list
    WHERE id NOT IN (SELECT id FROM newest WHERE feed = 'player_list')),
listed_teams AS (
    SELECT team_id, team_name, abbrev FROM ingest_team_list SEMI JOIN newest USING (fetch_id, pos)
    UNION
    SELECT competitor.id, competitor.name, competitor.abbreviated_name FROM team_list
    WHERE competitor.id NOT IN (SELECT id FROM newest WHERE feed = 'team_list')),
contested AS (
    SELECT match_id FROM ingest_match_list SEMI JOIN newest USING (fetch_id, pos)
    WHERE len(competitors) > 0
    UNION
    SELECT id FROM match_list
    WHERE len(competitors) > 0 AND id NOT IN (SELECT id FROM newest WHERE feed = 'match_list'))
SELECT player_id, match_id, game, hero, tag, team_id, team_name, abbrev, name,
       eliminations, damage, healing, deaths, points
FROM map_hero_lines
JOIN memberships USING (player_id)
LEFT JOIN listed_teams USING (team_id)
JOIN contested USING (match_id)
JOIN (SELECT DISTINCT id AS match_id, tag FROM match_calendar) USING (match_id)
JOIN (SELECT match_id, games FROM current_details) USING (match_id)
WHERE tag IS NOT NULL AND game BETWEEN 1 AND games
