SELECT league, match_date, home_team, away_team,
       count(*) AS n_versions,
       min(match_id) AS first_match_id,
       max(match_id) AS last_match_id,
       count(DISTINCT ftr) > 1 AS result_differs,
       count(DISTINCT [fthg, ftag]) > 1 AS score_differs
FROM ${clean_matches}
GROUP BY ALL
HAVING count(*) > 1
