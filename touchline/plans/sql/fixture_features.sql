WITH state AS MATERIALIZED (FROM ${elo_current} JOIN ${current_form} USING (league, team, last_date))
SELECT f.*,
       coalesce(home.elo, 1500) AS home_elo,
       coalesce(away.elo, 1500) AS away_elo,
       home_elo - away_elo AS elo_diff,
       if(home.team IS NULL, usual.form_gf, home.form_gf) AS home_form_gf,
       if(home.team IS NULL, usual.form_ga, home.form_ga) AS home_form_ga,
       if(home.team IS NULL, usual.form_sot_for, home.form_sot_for) AS home_form_sot_for,
       if(home.team IS NULL, usual.form_sot_against, home.form_sot_against) AS home_form_sot_against,
       if(home.team IS NULL, usual.form_pts, home.form_pts) AS home_form_pts,
       if(away.team IS NULL, usual.form_gf, away.form_gf) AS away_form_gf,
       if(away.team IS NULL, usual.form_ga, away.form_ga) AS away_form_ga,
       if(away.team IS NULL, usual.form_sot_for, away.form_sot_for) AS away_form_sot_for,
       if(away.team IS NULL, usual.form_sot_against, away.form_sot_against) AS away_form_sot_against,
       if(away.team IS NULL, usual.form_pts, away.form_pts) AS away_form_pts,
       home.team IS NULL OR away.team IS NULL AS low_confidence
FROM upcoming_fixtures f
LEFT JOIN state home ON home.league = f.league AND home.team = f.home_team
LEFT JOIN state away ON away.league = f.league AND away.team = f.away_team
LEFT JOIN ${league_average_form} usual ON usual.league = f.league
