-- uses: load_roster_sheets
WITH decisions AS (
    SELECT player, uploaded_at, coalesce(fantasy_team, 'FreeAgent') AS fantasy_team
    FROM load_roster_sheets WHERE player IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY player, uploaded_at ORDER BY upload_id DESC, line_no DESC) = 1),
changes AS (
    SELECT * FROM decisions
    QUALIFY fantasy_team IS DISTINCT FROM
        lag(fantasy_team) OVER (PARTITION BY player ORDER BY uploaded_at))
SELECT player, uploaded_at AS valid_from,
       lead(uploaded_at) OVER (PARTITION BY player ORDER BY uploaded_at) AS valid_to, fantasy_team
FROM changes
