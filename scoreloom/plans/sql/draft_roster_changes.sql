WITH lines AS (
    SELECT player AS written, fantasy_team, true AS drafted FROM draft_picks
    UNION SELECT player, fantasy_team, false FROM rosters)
SELECT upper(written) AS player,
       coalesce(list_sort(list(DISTINCT fantasy_team) FILTER (drafted)), []) AS draft_owners,
       coalesce(list_sort(list(DISTINCT fantasy_team) FILTER (NOT drafted)), []) AS roster_owners,
       CASE WHEN len(draft_owners) = 0 THEN 'added' WHEN len(roster_owners) = 0 THEN 'dropped'
            WHEN draft_owners = roster_owners THEN 'kept' ELSE 'traded' END AS change
FROM lines WHERE written IS NOT NULL AND fantasy_team IS NOT NULL GROUP BY 1
