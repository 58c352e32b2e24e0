-- uses: scored_facts
SELECT upper(name) AS name, count(DISTINCT match_id) AS matches_played,
       count(DISTINCT (match_id, game)) AS maps_played
FROM scored_facts WHERE name IS NOT NULL GROUP BY 1
