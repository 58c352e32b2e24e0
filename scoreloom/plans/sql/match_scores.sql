-- uses: current_details
SELECT DISTINCT match_id, i::INTEGER - 1 AS pos, scores[i].value AS score,
       competitors[i].name AS competitor
FROM (SELECT *, generate_subscripts(scores, 1) AS i FROM current_details)
LEFT JOIN match_list ON id = match_id
