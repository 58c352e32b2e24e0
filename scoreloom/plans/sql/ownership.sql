SELECT DISTINCT upper(player) AS name, fantasy_team
FROM rosters WHERE player IS NOT NULL AND fantasy_team IS NOT NULL
