WITH known AS MATERIALIZED (SELECT DISTINCT league, team FROM ${team_log}),
named AS (
    SELECT fixture_id, league, home_team AS team FROM upcoming_fixtures
    UNION
    SELECT fixture_id, league, away_team FROM upcoming_fixtures
)
SELECT league, team, count(*) AS n_fixtures, min(fixture_id) AS first_fixture_id,
       league IN (SELECT league FROM known) AS league_has_history
FROM named ANTI JOIN known USING (league, team)
WHERE team IS NOT NULL
GROUP BY league, team
