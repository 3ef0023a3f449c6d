WITH suggestions AS MATERIALIZED (FROM ${team_name_suggestions}),
proposed AS (
    SELECT f.*, home.suggestion AS new_home, away.suggestion AS new_away,
           coalesce(new_home, home_team) IS DISTINCT FROM coalesce(new_away, away_team) AS applies
    FROM upcoming_fixtures f
    LEFT JOIN suggestions home ON home.league = f.league AND home.team = f.home_team
    LEFT JOIN suggestions away ON away.league = f.league AND away.team = f.away_team
)
SELECT fixture_id, league,
       coalesce(if(applies, new_home, NULL), home_team) AS home_team,
       coalesce(if(applies, new_away, NULL), away_team) AS away_team,
       if(applies, list_count([new_home, new_away]), 0)::INT AS n_corrected
FROM proposed
