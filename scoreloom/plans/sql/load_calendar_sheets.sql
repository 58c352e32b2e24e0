-- uses: sheet_lines
SELECT upload_id, line_no, try_cast(digits[1] AS BIGINT) AS match_id,
       try_cast(digits[2] AS INTEGER) AS stage, try_cast(digits[3] AS INTEGER) AS week,
       fields[4] AS tag,
       coalesce(match_id IS NOT NULL AND tag = 'S' || stage || 'W' || week, false) AS valid
FROM (SELECT *, [regexp_extract(f, '^ *([+-]?[0-9]+) *$', 1) FOR f IN fields] AS digits
      FROM sheet_lines)
WHERE sheet = 'calendar'
