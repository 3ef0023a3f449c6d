SELECT match_id, venue, league, team, match_date,
       avg(gf) OVER previous AS form_gf,
       avg(ga) OVER previous AS form_ga,
       avg(sot_for) OVER previous AS form_sot_for,
       avg(sot_against) OVER previous AS form_sot_against,
       avg(pts) OVER previous AS form_pts
FROM ${team_log}
WINDOW previous AS (
    PARTITION BY league, team ORDER BY match_date, match_id
    ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING
)
