SELECT match_id, league, season, match_date, home_team, away_team,
       home_elo, away_elo, elo_diff, COLUMNS('_form_'), ftr
FROM ${prematch_form}
JOIN (SELECT match_id, home_elo, away_elo, elo_diff FROM ${elo_prematch}) USING (match_id)
WHERE COLUMNS('_form_') IS NOT NULL
