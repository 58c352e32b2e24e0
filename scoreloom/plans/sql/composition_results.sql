-- uses: current_documents, current_details, match_results, player_directory
WITH sides AS (
    SELECT home, away, home_score, away_score, unnest(teams).players AS players
    FROM current_documents JOIN match_results USING (match_id)
    JOIN (SELECT match_id, games FROM current_details) USING (match_id)
    WHERE game BETWEEN 1 AND games),
squads AS (SELECT team_name, list(player_id) AS ids FROM player_directory GROUP BY 1),
judged AS (
    SELECT sides.*, [p.esports_player_id FOR p IN players] AS fielded,
           list_sort([p.heroes[1].name FOR p IN players IF p.heroes[1].name IS NOT NULL]) AS heroes,
           coalesce(len(list_intersect(fielded, h.ids)), 0)
               - coalesce(len(list_intersect(fielded, a.ids)), 0) AS home_lead
    FROM sides
    LEFT JOIN squads h ON h.team_name = home
    LEFT JOIN squads a ON a.team_name = away),
credited AS (
    SELECT heroes, if(home_lead > 0, home, away) AS team,
           if(home_lead > 0, home_score, away_score) AS own,
           if(home_lead > 0, away_score, home_score) AS other
    FROM judged WHERE home_lead <> 0 AND len(heroes) > 0)
SELECT heroes, count(*) AS sides, count(DISTINCT team) AS teams,
       count(*) FILTER (own > other) AS wins, count(*) FILTER (own = other) AS draws,
       count(*) FILTER (own < other) AS losses,
       sum(own) / nullif(sum(own) + sum(other), 0) AS map_share
FROM credited GROUP BY heroes
