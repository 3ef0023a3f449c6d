SELECT DISTINCT *,
       CASE WHEN match_date IS NULL THEN 'bad_date'
            WHEN ftr IS NULL THEN 'no_result'
            WHEN ftr NOT IN ('H', 'D', 'A') THEN 'unknown_result'
            WHEN home_team IS NULL OR away_team IS NULL OR home_team = away_team THEN 'bad_teams'
       END AS reason
FROM match_results
WHERE reason IS NOT NULL
