WITH played AS (FROM ${clean_matches})
SELECT match_id, 'home' AS venue, league, season, match_date, home_team AS team,
       fthg AS gf, ftag AS ga, hst AS sot_for, ast AS sot_against,
       3 * (ftr = 'H')::INT + (ftr = 'D')::INT AS pts
FROM played
UNION ALL
SELECT match_id, 'away', league, season, match_date, away_team,
       ftag, fthg, ast, hst, 3 * (ftr = 'A')::INT + (ftr = 'D')::INT
FROM played
