SELECT DISTINCT id AS match_id, i::INTEGER - 1 AS pos, start_date, competitors[i].name AS name,
       competitors[CASE WHEN i & 1 = 1 THEN i + 1 ELSE i - 1 END].name AS opponent
FROM (SELECT *, generate_subscripts(competitors, 1) AS i FROM match_list)
