WITH sides AS (
    SELECT match_id, 'home' AS venue, league, home_team AS team, away_team AS opponent,
           season, match_date, fthg, ftag, ftr
    FROM match_results
    UNION
    SELECT match_id, 'away', league, away_team, home_team, season, match_date, fthg, ftag, ftr FROM match_results
)
SELECT *
FROM sides
SEMI JOIN (SELECT league, unnest([home_team, away_team]) AS team FROM upcoming_fixtures) USING (league, team)
ANTI JOIN (SELECT league, team FROM sides WHERE season = '2526') USING (league, team)
