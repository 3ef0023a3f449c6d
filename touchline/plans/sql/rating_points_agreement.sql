WITH earned AS (SELECT league, season, team, sum(pts) AS points FROM ${team_log} GROUP BY ALL)
SELECT league, season, count(*) AS n_teams,
       CASE WHEN min(points) < max(points) AND min(elo_end) < max(elo_end)
            THEN corr(elo_end, points) END AS correlation,
       first(team ORDER BY round(elo_end, 6) DESC, team) AS top_rated,
       first(team ORDER BY points DESC, team) AS top_points,
       top_rated = top_points AS same_leader
FROM ${elo_season_history}
JOIN earned USING (league, season, team)
GROUP BY league, season
