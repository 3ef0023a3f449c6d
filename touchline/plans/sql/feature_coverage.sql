WITH debuts AS (
    SELECT first(match_id ORDER BY match_date, match_id) AS match_id
    FROM ${team_log}
    GROUP BY league, team
)
SELECT league, season, count(*) AS n_clean,
       count(*) FILTER (is_debut) AS n_first_match,
       count(*) FILTER (NOT is_debut AND n_known < 10) AS n_missing_form,
       count(*) FILTER (NOT is_debut AND n_known = 10) AS n_complete
FROM (
    SELECT league, season, match_id IN (FROM debuts) AS is_debut,
           list_count([*COLUMNS('_form_')]) AS n_known
    FROM ${prematch_form}
)
GROUP BY ALL
