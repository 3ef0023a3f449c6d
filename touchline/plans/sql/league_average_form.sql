SELECT league, count(DISTINCT match_id) AS n_matches,
       avg(gf) AS form_gf,
       avg(ga) AS form_ga,
       avg(sot_for) AS form_sot_for,
       avg(sot_against) AS form_sot_against,
       avg(pts) AS form_pts
FROM ${team_log}
GROUP BY ALL
