SELECT league, season, team, count(*) AS n_matches,
       first(elo_before ORDER BY match_date, match_id) AS elo_start,
       last(elo_after ORDER BY match_date, match_id) AS elo_end,
       min(elo_after) AS elo_low, max(elo_after) AS elo_high
FROM ${rated_team_log}
GROUP BY ALL
