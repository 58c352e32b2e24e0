SELECT upper(spelling) AS name, list_sort(list(DISTINCT id)) AS player_ids,
       list_sort(list(DISTINCT spelling)) AS spellings
FROM (SELECT id, name AS spelling FROM player_list UNION SELECT player_id, name FROM season_stats)
WHERE spelling IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT id) > 1
