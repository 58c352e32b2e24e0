-- uses: ownership, load_roster_sheets
WITH starting AS (SELECT name AS player, min(fantasy_team) AS first_owner FROM ownership GROUP BY 1),
deciding AS (
    SELECT * FROM load_roster_sheets WHERE action <> 'invalid'
    QUALIFY row_number() OVER (
        PARTITION BY player ORDER BY uploaded_at DESC, upload_id DESC, line_no DESC) = 1)
SELECT player, coalesce(d.fantasy_team, first_owner) AS fantasy_team, upload_id,
       CASE WHEN first_owner IS NULL THEN 'added' WHEN d.fantasy_team <> first_owner THEN 'moved'
            ELSE 'kept' END AS change
FROM starting FULL JOIN deciding d USING (player)
WHERE action IS DISTINCT FROM 'release'
