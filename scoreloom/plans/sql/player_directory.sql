SELECT DISTINCT p.id AS player_id, p.name, p.membership.team.id AS team_id,
       t.competitor.name AS team_name, t.competitor.abbreviated_name AS abbrev
FROM (SELECT id, name, unnest(teams) AS membership FROM player_list) p
LEFT JOIN team_list t ON t.competitor.id = p.membership.team.id
