WITH match_results AS (FROM ${latest_versions} WHERE season = '2627')
SELECT league, team, count(*) AS played,
       count(*) FILTER (pts = 3) AS won, count(*) FILTER (pts = 1) AS drawn, count(*) FILTER (pts = 0) AS lost,
       coalesce(sum(gf), 0)::BIGINT AS goals_for, coalesce(sum(ga), 0)::BIGINT AS goals_against,
       3 * won + drawn AS points,
       rank() OVER (PARTITION BY league ORDER BY sum(pts) DESC) AS table_rank
FROM ${team_log}
GROUP BY league, team
