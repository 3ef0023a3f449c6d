WITH aliases AS MATERIALIZED (FROM ${team_aliases}),
proposed AS (
    SELECT m.*, coalesce(home.suggestion, home_team) AS new_home, coalesce(away.suggestion, away_team) AS new_away
    FROM match_results m
    LEFT JOIN aliases home ON home.league = m.league AND home.team = m.home_team
    LEFT JOIN aliases away ON away.league = m.league AND away.team = m.away_team
),
renamed AS MATERIALIZED (
    SELECT * EXCLUDE (new_home, new_away) REPLACE (
        if(new_home = new_away, home_team, new_home) AS home_team,
        if(new_home = new_away, away_team, new_away) AS away_team
    )
    FROM proposed
)
SELECT league, team, merged.elo, merged.n_matches,
       merged.elo - unmerged.elo AS elo_change, merged.n_matches - unmerged.n_matches AS n_matches_change
FROM (WITH match_results AS (FROM renamed) FROM ${elo_current}) merged
JOIN ${elo_current} unmerged USING (league, team)
