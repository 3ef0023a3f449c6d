WITH matches AS (
    SELECT league, season, count(*) AS n_rows, min(match_date) AS first_date, max(match_date) AS last_date
    FROM match_results GROUP BY ALL
),
players AS (SELECT league, season, count(*) AS n_rows FROM player_stints GROUP BY ALL),
leagues AS (
    SELECT league, count(*) AS n_rows, count(DISTINCT season) AS n_seasons,
           min(match_date) AS league_first_date, max(match_date) AS league_last_date
    FROM match_results GROUP BY ALL
)
SELECT league, season,
       coalesce(matches.n_rows, 0) AS n_match_rows, coalesce(players.n_rows, 0) AS n_player_rows,
       first_date, last_date,
       coalesce(leagues.n_rows, 0) AS league_match_rows, coalesce(n_seasons, 0) AS league_seasons,
       league_first_date, league_last_date
FROM matches
FULL JOIN players USING (league, season)
LEFT JOIN leagues USING (league)
