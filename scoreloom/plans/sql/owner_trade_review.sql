-- uses: weekly_scores, draft_roster_changes
WITH holdings AS (
    SELECT player AS name, draft_owners, roster_owners,
           unnest(list_distinct(draft_owners || roster_owners)) AS fantasy_team
    FROM draft_roster_changes),
valued AS (
    SELECT fantasy_team, NOT list_contains(draft_owners, fantasy_team) AS is_signed,
           NOT list_contains(roster_owners, fantasy_team) AS is_released,
           (SELECT sum(points) FROM weekly_scores s WHERE s.name = h.name) AS points
    FROM holdings h)
SELECT fantasy_team, count(*) FILTER (NOT is_signed AND NOT is_released) AS kept,
       count(*) FILTER (is_signed) AS signed, count(*) FILTER (is_released) AS released,
       coalesce(sum(points) FILTER (is_signed), 0) AS signed_points,
       coalesce(sum(points) FILTER (is_released), 0) AS released_points,
       signed_points - released_points AS net_points
FROM valued GROUP BY 1
