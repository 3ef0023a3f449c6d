WITH form AS MATERIALIZED (FROM ${rolling_form})
SELECT m.match_id, m.league, m.season, m.match_date, m.home_team, m.away_team,
       home.form_gf AS home_form_gf,
       home.form_ga AS home_form_ga,
       home.form_sot_for AS home_form_sot_for,
       home.form_sot_against AS home_form_sot_against,
       home.form_pts AS home_form_pts,
       away.form_gf AS away_form_gf,
       away.form_ga AS away_form_ga,
       away.form_sot_for AS away_form_sot_for,
       away.form_sot_against AS away_form_sot_against,
       away.form_pts AS away_form_pts,
       m.ftr
FROM ${clean_matches} m
JOIN form home ON home.match_id = m.match_id AND home.venue = 'home'
JOIN form away ON away.match_id = m.match_id AND away.venue = 'away'
