WITH RECURSIVE
played AS MATERIALIZED (FROM ${clean_matches}),
links AS MATERIALIZED (
    SELECT league, home_team AS team, away_team AS other FROM played
    UNION
    SELECT league, away_team, home_team FROM played
),
reach AS (
    FROM links
    UNION
    SELECT reach.league, reach.team, links.other
    FROM reach JOIN links ON links.league = reach.league AND links.team = reach.other
),
members AS (SELECT league, team, min(other) AS pool_name, count(*) AS pool_teams FROM reach GROUP BY ALL),
pools AS (
    SELECT members.league, pool_name, count(*) AS pool_matches,
           count(*) OVER (PARTITION BY members.league) AS league_pools
    FROM members JOIN played ON played.league = members.league AND played.home_team = members.team
    GROUP BY members.league, pool_name
)
FROM members JOIN pools USING (league, pool_name)
