WITH entries AS (SELECT * FROM match_calendar WHERE id IS NOT NULL),
problems AS (
    SELECT id, 'not_in_calendar' AS problem FROM match_list ANTI JOIN entries USING (id)
    UNION SELECT id, 'not_in_list' FROM entries ANTI JOIN match_list USING (id)
    UNION SELECT id, 'repeated_row' FROM entries GROUP BY id, stage, week, tag HAVING count(*) > 1
    UNION SELECT id, 'several_tags' FROM entries GROUP BY id HAVING count(DISTINCT tag) > 1
    UNION SELECT id, 'bad_tag' FROM entries WHERE (tag = 'S' || stage || 'W' || week) IS NOT TRUE)
SELECT id AS match_id, problem, (SELECT count(*) FROM entries e WHERE e.id = p.id) AS calendar_rows
FROM problems p
