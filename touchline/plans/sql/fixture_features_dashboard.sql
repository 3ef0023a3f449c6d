WITH state AS MATERIALIZED (FROM ${elo_current} JOIN ${current_form} USING (league, team, last_date))
SELECT f.*,
       coalesce(home.elo, 1500) AS home_elo,
       coalesce(away.elo, 1500) AS away_elo,
       home_elo - away_elo AS elo_diff,
       if(home.team IS NULL, 1.4, home.form_gf) AS home_form_gf,
       if(home.team IS NULL, 1.4, home.form_ga) AS home_form_ga,
       4.5::DOUBLE AS home_form_sot_for,
       4.5::DOUBLE AS home_form_sot_against,
       if(home.team IS NULL, 1.35, home.form_pts) AS home_form_pts,
       if(away.team IS NULL, 1.4, away.form_gf) AS away_form_gf,
       if(away.team IS NULL, 1.4, away.form_ga) AS away_form_ga,
       4.5::DOUBLE AS away_form_sot_for,
       4.5::DOUBLE AS away_form_sot_against,
       if(away.team IS NULL, 1.35, away.form_pts) AS away_form_pts
FROM upcoming_fixtures f
LEFT JOIN state home ON home.league = f.league AND home.team = f.home_team
LEFT JOIN state away ON away.league = f.league AND away.team = f.away_team
