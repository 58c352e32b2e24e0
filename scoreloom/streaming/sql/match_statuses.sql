WITH judged AS (
    SELECT id AS match_id, fetch_id, fetched_at, list_max([g.number FOR g IN games]) AS highest,
           CASE WHEN list_contains([g.state FOR g IN games], 'PENDING') THEN 'pending'
                WHEN highest > 0 THEN 'played' ELSE 'empty' END AS status
    FROM match_details WHERE id IS NOT NULL)
SELECT match_id, fetch_id, fetched_at, status,
       CASE WHEN status = 'played' THEN highest ELSE 0 END AS games,
       min(fetched_at) FILTER (status = 'played') OVER (PARTITION BY match_id) AS first_played_at
FROM judged
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
