-- uses: sheet_lines
SELECT upload_id, line_no, uploaded_at, upper(fields[1]) AS player, fields[2] AS fantasy_team,
       CASE WHEN player IS NULL THEN 'invalid' WHEN fantasy_team IS NULL THEN 'release'
            ELSE 'assign' END AS action
FROM sheet_lines WHERE sheet = 'rosters'
