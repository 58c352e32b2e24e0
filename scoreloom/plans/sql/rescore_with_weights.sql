-- uses: scored_facts
WITH lines AS (SELECT DISTINCT * EXCLUDE (team_id, team_name, abbrev, name) FROM scored_facts),
weighted AS (
    SELECT player_id, tag, match_id, unnest(['standard', 'slayer', 'survivor']) AS scheme,
           unnest([points, eliminations + damage / 1000 + healing / 2000, points - deaths]) AS score
    FROM lines),
per_match AS (
    SELECT scheme, player_id, tag, sum(score) AS score FROM weighted GROUP BY 1, 2, 3, match_id),
per_week AS (SELECT scheme, player_id, max(score) AS score FROM per_match GROUP BY 1, 2, tag),
seasons AS (
    SELECT scheme, player_id, CASE WHEN abs(sum(score)) < 1e-4 THEN 0 ELSE sum(score) END AS points
    FROM per_week GROUP BY 1, 2),
placed AS (
    SELECT *, rank() OVER (PARTITION BY scheme ORDER BY round(points, 9) DESC) AS place FROM seasons)
SELECT p.*, s.place - p.place AS places_gained
FROM placed p JOIN placed s ON s.player_id = p.player_id AND s.scheme = 'standard'
