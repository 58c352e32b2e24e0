WITH fetches AS (SELECT DISTINCT ON (fetch_id) fetch_id, teams FROM map_stats),
sides AS (SELECT fetch_id, unnest(teams) AS side FROM fetches),
players AS (SELECT fetch_id, unnest(side.players) AS player FROM sides),
picks AS (
    SELECT fetch_id, player.esports_player_id AS player_id, unnest(player.heroes) AS pick
    FROM players),
entries AS (SELECT fetch_id, player_id, pick.name AS hero, unnest(pick.stats) AS entry FROM picks)
SELECT fetch_id, player_id, hero, entry.name AS stat, entry.value AS value
FROM entries
WHERE entry IS NOT NULL
