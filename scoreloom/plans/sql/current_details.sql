SELECT id AS match_id, fetch_id, fetched_at, scores, games AS game_list,
       CASE WHEN list_contains([g.state FOR g IN games], 'PENDING') THEN 0
            ELSE coalesce(list_max([g.number FOR g IN games]), 0) END AS games
FROM match_details
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, fetch_id DESC) = 1
