WITH due AS (
    SELECT DISTINCT league, home_team, away_team
    FROM ${stream_fixture_results} WHERE match_id IS NULL AND home_team <> away_team
), remaining AS (
    SELECT league, team, count(*) AS n_open
    FROM (SELECT league, unnest([home_team, away_team]) AS team FROM due) GROUP BY league, team
), teams AS (
    SELECT league, team, coalesce(s.played, 0) AS played, coalesce(s.points, 0) AS points,
           coalesce(r.n_open, 0) AS n_open, coalesce(s.points, 0) + 3 * coalesce(r.n_open, 0) AS max_points
    FROM ${stream_standings} s FULL JOIN remaining r USING (league, team)
)
SELECT own.*,
       1 + count(*) FILTER (rival.points > own.points) AS table_rank,
       1 + count(*) FILTER (rival.points > own.max_points) AS best_rank,
       1 + count(*) FILTER (rival.max_points > own.points AND rival.team <> own.team) AS worst_rank
FROM teams own JOIN teams rival ON rival.league = own.league
GROUP BY ALL
