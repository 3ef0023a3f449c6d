SELECT match_id, * EXCLUDE (match_id)
FROM ${latest_versions}
WHERE match_date IS NOT NULL AND ftr IN ('H', 'D', 'A') AND home_team <> away_team
