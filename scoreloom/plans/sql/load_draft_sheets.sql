-- uses: sheet_lines
SELECT upload_id, line_no, fields[1] AS player, fields[2] AS fantasy_team,
       coalesce(fantasy_team IS NOT NULL AND player = upper(player), false) AS valid
FROM sheet_lines WHERE sheet = 'draft'
