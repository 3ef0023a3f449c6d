SELECT league, team, count(*)::INT AS n_recent, max(match_date) AS last_date,
       avg(gf) AS form_gf,
       avg(ga) AS form_ga,
       avg(sot_for) AS form_sot_for,
       avg(sot_against) AS form_sot_against,
       avg(pts) AS form_pts
FROM (
    FROM ${team_log}
    QUALIFY row_number() OVER (PARTITION BY league, team ORDER BY match_date DESC, match_id DESC) <= 5
)
GROUP BY ALL
