-- uses: report_player_value
SELECT * FROM report_player_value WHERE fantasy_team IN ('Velvet Otters', 'FreeAgent')
