SELECT match_id,
       row_number() OVER (PARTITION BY league ORDER BY match_date, match_id) - 1 AS match_no,
       * EXCLUDE (match_id)
FROM (SELECT DISTINCT * FROM match_results)
WHERE match_date IS NOT NULL AND ftr IN ('H', 'D', 'A') AND home_team <> away_team
