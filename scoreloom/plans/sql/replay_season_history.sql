-- uses: downloaded_lines, match_schedule, player_directory
WITH mondays AS (
    SELECT as_of, row_number() OVER (ORDER BY as_of) AS number
    FROM (SELECT DISTINCT date_trunc('week', fetched_at)::TIMESTAMP + INTERVAL 7 DAY AS as_of
          FROM (SELECT fetched_at FROM map_stats UNION SELECT fetched_at FROM match_details))),
known_maps AS (
    SELECT number, esports_match_id AS match_id, game_number AS game, fetch_id
    FROM map_stats JOIN mondays ON fetched_at < as_of
    QUALIFY row_number() OVER (
        PARTITION BY number, match_id, game ORDER BY fetched_at DESC, fetch_id DESC) = 1),
known_matches AS (
    SELECT number, id AS match_id, list_max([g.number FOR g IN games]) AS highest,
           coalesce(list_contains([g.state FOR g IN games], 'PENDING'), false) AS is_pending
    FROM match_details JOIN mondays ON fetched_at < as_of
    QUALIFY row_number() OVER (PARTITION BY number, id ORDER BY fetched_at DESC, fetch_id DESC) = 1),
facts AS (
    SELECT number, name, team_name, tag, match_id, game, points
    FROM known_maps
    JOIN downloaded_lines USING (fetch_id)
    JOIN known_matches USING (number, match_id)
    JOIN (SELECT DISTINCT match_id, tag FROM match_schedule) USING (match_id)
    JOIN player_directory USING (player_id)
    WHERE NOT is_pending AND game BETWEEN 1 AND highest AND name IS NOT NULL),
best AS (
    SELECT number, name, sum(points) AS total
    FROM facts WHERE team_name IS NOT NULL
    GROUP BY number, name, tag, team_name, match_id
    QUALIFY round(total, 9) = max(round(total, 9)) OVER (PARTITION BY number, name, tag)),
placed AS (
    SELECT *, rank() OVER (PARTITION BY number ORDER BY round(points, 9) DESC) AS place
    FROM (SELECT number, upper(name) AS name, sum(total) AS points FROM best GROUP BY 1, 2)),
played AS (
    SELECT number, upper(name) AS name, count(DISTINCT match_id) AS matches_played,
           count(DISTINCT (match_id, game)) AS maps_played
    FROM facts GROUP BY 1, 2)
SELECT as_of, name, points, matches_played, maps_played, place, previous_place
FROM placed
JOIN played USING (number, name)
JOIN mondays USING (number)
LEFT JOIN (SELECT number + 1 AS number, name, place AS previous_place FROM placed) USING (number, name)
