SELECT f.*, match_id, match_date, fthg, ftag, ftr
FROM upcoming_fixtures f
LEFT JOIN (FROM ${stream_clean_matches} WHERE season = '2627') USING (league, home_team, away_team)
QUALIFY row_number() OVER (PARTITION BY fixture_id ORDER BY match_date, match_id) = 1
