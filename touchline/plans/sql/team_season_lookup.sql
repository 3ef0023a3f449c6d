SELECT DISTINCT f.fixture_id, m.match_id, m.league, m.match_date, m.home_team, m.away_team,
       m.fthg, m.ftag, m.ftr, m.home_team = f.home_team AS same_venue
FROM upcoming_fixtures f
JOIN match_results m ON m.league = f.league
WHERE m.season = '2526'
  AND ((m.home_team = f.home_team AND m.away_team = f.away_team)
    OR (m.home_team = f.away_team AND m.away_team = f.home_team))
