SELECT league, season, team, scored, conceded, 3 * (ftr = win)::INT + (ftr = 'D')::INT AS earned
FROM (
    SELECT league, season, ftr,
           unnest([home_team, away_team]) AS team, unnest(['H', 'A']) AS win,
           unnest([fthg, ftag]) AS scored, unnest([ftag, fthg]) AS conceded
    FROM match_results
)
WHERE ftr IS NOT NULL AND team IS NOT NULL
