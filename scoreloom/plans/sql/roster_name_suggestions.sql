WITH listed AS (SELECT DISTINCT upper(name) AS name FROM player_list WHERE name IS NOT NULL),
unmatched AS (
    SELECT upper(player) AS name FROM rosters WHERE player IS NOT NULL EXCEPT SELECT * FROM listed),
shortened AS (
    SELECT name, i, substr(name, 1, i - 1) || substr(name, i + 1) AS rest
    FROM (SELECT name, unnest(range(1, length(name) + 1)) AS i
          FROM (SELECT * FROM listed UNION SELECT * FROM unmatched))),
edits AS (
    SELECT a.name, b.name AS suggestion FROM shortened a JOIN shortened b USING (i, rest)
    UNION SELECT name, rest FROM shortened
    UNION SELECT rest, name FROM shortened)
SELECT name AS player, suggestion, count(suggestion) OVER (PARTITION BY name) AS candidates
FROM unmatched
LEFT JOIN (SELECT * FROM edits WHERE suggestion IN (SELECT name FROM listed)) USING (name)
