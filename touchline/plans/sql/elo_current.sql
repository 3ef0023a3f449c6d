SELECT league, team, last(elo_after ORDER BY match_date, match_id) AS elo,
       count(*) AS n_matches, max(match_date) AS last_date
FROM ${rated_team_log}
GROUP BY ALL
